"""Column expressions shared by the jobs."""

from spikeweave.functions.arrays import element_count, first_location
from spikeweave.functions.numeric import firing_rate, is_missing, nan_to_null, round4, utc_text, whole_int

__all__ = [
    "element_count", "first_location", "firing_rate", "is_missing",
    "nan_to_null", "round4", "utc_text", "whole_int",
]
