"""Per-batch steps of the snapshot load: stamp, scope and measure."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_run_date
from tidemark.functions.metrics import mean_or_fallback, used_fallback


def stamp_execution_date(df: DataFrame, execution_date: str | _dt.date | None,
                         column: str = "dt") -> DataFrame:
    """Write the run's execution date to ``column`` on every row.

    The date is resolved once on the driver (text is parsed as year-month-day
    with one- or two-digit month and day; ``None`` means today), so a run
    that crosses midnight still has one date.  An existing ``column`` is
    replaced in place; a bad date fails before any row is read.
    """
    day = parse_run_date(execution_date)
    return df.withColumn(column, F.lit(day))


def allow_list_condition(column: Column | str, values: Sequence[str] | None) -> Column | None:
    """The condition of one allow list: ``None`` means no filter, an empty list
    keeps nothing, and a null value never matches a present list."""
    if values is None:
        return None
    c = F.col(column) if isinstance(column, str) else column
    if len(values) == 0:
        return F.lit(False)
    return c.isin(list(values))


def filter_allow_lists(df: DataFrame, sku_filter: Sequence[str] | None = None,
                       store_filter: Sequence[str] | None = None,
                       sku_column: str = "sku", store_column: str = "store") -> DataFrame:
    """Narrow an input to SKU and store allow lists, matched as exact text.

    Both lists apply together.  Written as ``isin`` right after the scan, the
    condition reaches the Parquet reader as a pushed filter.
    """
    out = df
    for column, values in ((sku_column, sku_filter), (store_column, store_filter)):
        cond = allow_list_condition(column, values)
        if cond is not None:
            out = out.filter(cond)
    return out


def mean_metric(df: DataFrame, column: str = "bar") -> DataFrame:
    """One row: the batch's mean of ``column`` named ``avg_<column>``, with fallback.

    Computed as a partial then a final aggregate, so only one partial row per
    task crosses the network.
    """
    return df.agg(
        F.lit(f"avg_{column}").alias("metric"),
        mean_or_fallback(column).alias("value"),
        used_fallback(column).alias("used_fallback"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows, every repeat and null-bearing row included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))
