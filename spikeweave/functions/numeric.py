"""Numeric expressions: reported rounding, firing rate, NaN handling, integer casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round4(c: Column | str) -> Column:
    """Round a double to 4 decimals the way the reports do.

    The value is first written with 15 significant digits, then that decimal
    is rounded half away from zero.  Going through the 15-digit text makes
    values such as 0.00015 (stored as 0.000149999...) round to 0.0002.
    NaN and infinities pass through unchanged; NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    as_text = F.format_string("%.14e", c)
    rounded = as_text.try_cast("decimal(38,4)").cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), c).otherwise(rounded)


def utc_text(c: Column | str, length: int = 19) -> Column:
    """The first ``length`` characters of a timestamp's UTC text (yyyy-MM-dd HH:mm:ss), in any session time zone."""
    micros = F.unix_micros(F.col(c) if isinstance(c, str) else c)
    since = F.make_dt_interval(secs=(micros / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)"))
    return F.substring((F.lit("1970-01-01").cast("timestamp_ntz") + since).cast("string"), 1, length)


def firing_rate(spikes: Column | str) -> Column:
    """Mean firing rate of a spike array, in stored element order.

    0.0 for no spike (or a NULL array), 1.0 for one spike, otherwise
    n / (last - first).  An unsorted array can give a negative rate.
    Equal first and last elements give NULL instead of a division error.
    """
    spikes = F.col(spikes) if isinstance(spikes, str) else spikes
    n = F.coalesce(F.size(spikes), F.lit(0))
    n = F.when(n < 0, 0).otherwise(n)
    span = F.try_element_at(spikes, F.lit(-1)) - F.try_element_at(spikes, F.lit(1))
    return (
        F.when(n == 0, F.lit(0.0))
        .when(n == 1, F.lit(1.0))
        .otherwise(F.try_divide(n.cast("double"), F.when(span != 0, span)))
    )


def spike_count(spikes: Column | str) -> Column:
    """Number of elements of a spike array; a NULL array counts 0."""
    spikes = F.col(spikes) if isinstance(spikes, str) else spikes
    return F.coalesce(F.size(spikes), F.lit(0)).cast("int")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, infinities included, is unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def is_whole(c: Column | str) -> Column:
    """True for a finite whole-valued double; False for NULL, NaN, infinities and fractions."""
    c = F.col(c) if isinstance(c, str) else c
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, F.rint(c) == c).otherwise(F.lit(False))


def whole_int(c: Column | str) -> Column:
    """A double as INT when it is a whole number within INT range, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    in_range = is_whole(c) & (c >= -2147483648.0) & (c <= 2147483647.0)
    return F.when(in_range, c.try_cast("int"))
