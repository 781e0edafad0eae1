"""The batch metric: a mean with the job's 1.0 fallback.

When a batch has no non-null value the logged metric is 1.0, not 0 or
null; ``used_fallback`` tells such a value apart from a true 1.0.  Nulls are
skipped and a NaN makes the mean NaN without triggering the fallback.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK_MEAN = 1.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_or_fallback(c: Column | str) -> Column:
    """Aggregate: mean of the non-null values, or 1.0 when there is none."""
    v = _col(c)
    return F.when(F.count(v) == 0, F.lit(FALLBACK_MEAN)).otherwise(F.avg(v))


def used_fallback(c: Column | str) -> Column:
    """Aggregate: true when the mean fell back to 1.0."""
    return F.count(_col(c)) == 0


def finalize_mean(total_count: Column | str, mean: Column | str) -> Column:
    """Apply the fallback to a mean computed elsewhere, given its non-null count."""
    return F.when(F.coalesce(_col(total_count), F.lit(0)) == 0, F.lit(FALLBACK_MEAN)).otherwise(_col(mean))


def metric(map_col: Column | str, key: str) -> Column:
    """A value of a logged map, null when the key is absent."""
    return F.try_element_at(_col(map_col), F.lit(key))


def usable(c: Column | str) -> Column:
    """True when a logged number exists and is not NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)
