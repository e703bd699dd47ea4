"""Array expressions over spike trains and electrode lists.

Small per-row expressions stay SQL higher-order functions.  Counting spikes
in many windows per neuron uses Arrow-batched helpers that sort a spike
train once and binary-search each window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType


def element_count(array_of_structs: str, field: str) -> Column:
    """Number of elements of an array of structs, NULL for a NULL array.

    Counting one scalar field (``units.SNR`` rather than ``units``) lets the
    Parquet scan read that one leaf instead of the whole nested array, which
    for units would include every spike train.
    """
    return F.size(F.col(f"{array_of_structs}.{field}"))


def first_location(electrodes: Column | str) -> Column:
    """A unit's brain region: the first electrode's location, 'None' when missing.

    Only the first array element counts; text is kept exactly as stored.
    """
    electrodes = F.col(electrodes) if isinstance(electrodes, str) else electrodes
    first = F.try_element_at(electrodes, F.lit(1))
    return F.coalesce(first.getField("location"), F.lit("None"))


def _sorted_spikes(values) -> np.ndarray:
    if values is None:
        return np.empty(0)
    arr = np.asarray(values, dtype=float)
    return np.sort(arr)


def _bounds(values) -> np.ndarray:
    return np.empty(0) if values is None else np.asarray(values, dtype=float)


@F.pandas_udf(ArrayType(LongType()))
def window_counts(spikes: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """For each row: the number of spikes t with start <= t < stop, for every (start, stop) pair.

    The spike array is sorted once and each window costs two binary
    searches, so a neuron with S spikes and T windows costs O((S + T) log S)
    instead of O(S x T).  NaN and NULL spikes never count (they sort last and
    fail every comparison, as in SQL).
    """
    out = []
    for s, a, b in zip(spikes, starts, stops):
        arr = _sorted_spikes(s)
        lo, hi = _bounds(a), _bounds(b)
        counts = np.searchsorted(arr, hi, "left") - np.searchsorted(arr, lo, "left")
        out.append(np.maximum(counts, 0).astype(np.int64))
    return pd.Series(out)


PSTH_BINS = 20
PSTH_FIRST = -5
PSTH_WIDTH = 0.1
PSTH_FROM, PSTH_TO = -0.5, 1.5


def _binned(spikes: np.ndarray, onsets: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Counts of sorted ``spikes`` per group of onsets and bin, one after another."""
    lo = np.searchsorted(spikes, onsets + PSTH_FROM - PSTH_WIDTH, "left")
    near = np.searchsorted(spikes, onsets + PSTH_TO + PSTH_WIDTH, "left") - lo
    at = np.arange(near.sum()) + np.repeat(lo - np.cumsum(near) + near, near)
    d = spikes[at] - np.repeat(onsets, near)
    b = np.floor(d / PSTH_WIDTH) - PSTH_FIRST
    inside = (d >= PSTH_FROM) & (d < PSTH_TO) & (b >= 0) & (b < PSTH_BINS)
    cells = np.repeat(groups, near)[inside] * PSTH_BINS + b[inside].astype(np.int64)
    return np.bincount(cells, minlength=n_groups * PSTH_BINS)


@F.arrow_udf(ArrayType(ArrayType(LongType())))
def onset_bin_counts(spikes: pa.Array, onsets: pa.Array) -> pa.Array:
    """For each row and each group of onsets: spike counts in the 20 bins floor((t - onset) / 0.1), -5..14.

    Counts are summed over the onsets of a group, so a row's result has the
    size of its groups however many onsets they hold.  Only spikes with
    -0.5 <= t - onset < 1.5 count; the offsets are computed exactly as
    written, and the sorted array limits the work to the spikes near each onset.
    """
    counts, sizes = [np.empty(0, np.int64)], [0]
    for s, groups in zip(spikes, onsets):
        arr = np.sort(s.values.to_numpy(zero_copy_only=False)) if s.is_valid else np.empty(0)
        lengths = groups.values.value_lengths().to_numpy()
        ons = groups.values.flatten().to_numpy()
        counts.append(_binned(arr, ons, np.repeat(np.arange(len(lengths)), lengths), len(lengths)))
        sizes.append(len(lengths))
    flat = np.concatenate(counts)
    per_group = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, PSTH_BINS, dtype=np.int32), flat)
    return pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), per_group)
