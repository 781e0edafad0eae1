"""Comparing tables without collecting them.

Rows are compared as multisets: row order is ignored, repeats count, null
equals null and NaN equals NaN (Spark's grouping treats both that way).
Each side becomes signed copy counts per distinct row, so the work is one
aggregation shuffle with map-side combining, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.schema import SchemaMismatch


def check_same_columns(expected: DataFrame, actual: DataFrame) -> None:
    """Fail before any job when the two tables differ in column names, order or types."""
    e = [(f.name, f.dataType) for f in expected.schema.fields]
    a = [(f.name, f.dataType) for f in actual.schema.fields]
    if e != a:
        raise SchemaMismatch(
            f"schemas differ: expected {[(n, t.simpleString()) for n, t in e]}, "
            f"actual {[(n, t.simpleString()) for n, t in a]}"
        )


def _within(df: DataFrame, partitions: DataFrame, partition_col: str) -> DataFrame:
    """The rows of ``df`` in the given partitions; a null partition matches null."""
    wanted = partitions.select(F.col(partition_col).alias("_partition"))
    return df.join(wanted, F.col(partition_col).eqNullSafe(F.col("_partition")), "left_semi")


def changed_partitions(a: DataFrame, b: DataFrame, partition_col: str) -> DataFrame:
    """Per partition value on either side: row counts and whether the two sides agree.

    Agreement is decided from order-free fingerprints and row counts, small
    aggregates that move no rows.  The result has one row per partition and
    is kept in the shared checkpoint folder, so later steps read it instead
    of recomputing both tables.
    """
    fa = partition_fingerprints(a, partition_col).toDF(partition_col, "rows_a", "_fa")
    fb = partition_fingerprints(b, partition_col).toDF(partition_col, "rows_b", "_fb")
    same = (F.col("rows_a") == F.col("rows_b")) & (F.col("_fa") == F.col("_fb"))
    return (fa.join(fb, fa[partition_col].eqNullSafe(fb[partition_col]), "full_outer")
            .select(F.coalesce(fa[partition_col], fb[partition_col]).alias(partition_col),
                    F.coalesce("rows_a", F.lit(0)).cast("bigint").alias("rows_a"),
                    F.coalesce("rows_b", F.lit(0)).cast("bigint").alias("rows_b"),
                    F.coalesce(same, F.lit(False)).alias("same"))
            .checkpoint(eager=True))


def copy_count_changes(before: DataFrame, after: DataFrame, name: str = "diff",
                       partition_col: str | None = None) -> DataFrame:
    """One row per distinct row whose number of copies differs: ``after - before``.

    With ``partition_col``, only partitions whose fingerprints differ are
    compared row by row.
    """
    cols = before.columns
    if partition_col is not None:
        changed = changed_partitions(before, after, partition_col).filter(~F.col("same")).select(partition_col)
        before, after = _within(before, changed, partition_col), _within(after, changed, partition_col)
    signed = (before.select(*cols, F.lit(-1).cast("bigint").alias("_w"))
              .unionByName(after.select(*cols, F.lit(1).cast("bigint").alias("_w"))))
    return (signed.groupBy(*cols).agg(F.sum("_w").alias(name))
            .filter(F.col(name) != 0))


def compare_tables(expected: DataFrame, actual: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Differing rows of two tables with equal schemas, with both row counts.

    ``diff`` is copies in ``actual`` minus copies in ``expected``.  Names and
    types are checked before any job runs.  With ``partition_col``, each
    partition is first fingerprinted on both sides (a small aggregate, no
    row shuffle) and only partitions whose fingerprint or row count differs
    go through the row-level comparison, so two mostly equal tables shuffle
    almost nothing.
    """
    check_same_columns(expected, actual)
    cols = expected.columns
    if partition_col is None:
        # The two row counts are one small aggregate, read without any column.
        counts = (expected.select(F.lit(-1).alias("_w"))
                  .unionByName(actual.select(F.lit(1).alias("_w")))
                  .agg(F.count(F.when(F.col("_w") < 0, 1)).alias("e"),
                       F.count(F.when(F.col("_w") > 0, 1)).alias("a"))
                  .first())
    else:
        per_part = changed_partitions(expected, actual, partition_col)
        counts = per_part.agg(F.coalesce(F.sum("rows_a"), F.lit(0)).alias("e"),
                              F.coalesce(F.sum("rows_b"), F.lit(0)).alias("a")).first()
        changed = per_part.filter(~F.col("same")).select(partition_col)
        expected, actual = _within(expected, changed, partition_col), _within(actual, changed, partition_col)
    signed = (expected.select(*cols, F.lit(-1).cast("bigint").alias("_w"))
              .unionByName(actual.select(*cols, F.lit(1).cast("bigint").alias("_w"))))
    return (signed.groupBy(*cols).agg(F.sum("_w").alias("diff"))
            .filter(F.col("diff") != 0)
            .select(*cols, "diff",
                    F.lit(counts["e"]).cast("bigint").alias("expected_rows"),
                    F.lit(counts["a"]).cast("bigint").alias("actual_rows")))


def partition_differences(a: DataFrame, b: DataFrame, partition_col: str) -> DataFrame:
    """Per partition value on either side: rows of each side and how many rows differ.

    ``differing`` is the sum over distinct rows of the absolute difference
    of copy counts (null equal to null, NaN equal to NaN).  Partitions whose
    fingerprints and row counts agree are settled from those small
    aggregates with ``differing`` 0; only the others are compared row by row.
    """
    check_same_columns(a, b)
    cols = a.columns
    per_part = changed_partitions(a, b, partition_col)
    changed = per_part.filter(~F.col("same")).select(partition_col)
    side = (_within(a, changed, partition_col).select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
            .unionByName(_within(b, changed, partition_col)
                         .select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    detail = (side.groupBy(*cols).agg(F.sum("_a").alias("_ca"), F.sum("_b").alias("_cb"))
              .groupBy(partition_col).agg(F.sum(F.abs(F.col("_ca") - F.col("_cb"))).alias("_d")))
    return (per_part.join(detail, per_part[partition_col].eqNullSafe(detail[partition_col]), "left")
            .select(per_part[partition_col], "rows_a", "rows_b",
                    F.coalesce(F.col("_d"), F.lit(0)).cast("bigint").alias("differing")))


def compare_keyed(expected: DataFrame, actual: DataFrame, keys: Sequence[str], value: str,
                  flag: str | None = None, atol: float = 1e-6, rtol: float = 1e-3) -> DataFrame:
    """Rows of two keyed tables that do not match within a tolerance.

    Keys are matched null-safely by a full outer join.  Values match when
    both are NaN or ``abs(actual - expected) <= atol + rtol * abs(expected)``;
    an optional boolean ``flag`` column must also be equal.  ``status`` says
    whether a key is ``missing`` from actual, ``extra`` in it or ``changed``.
    """
    e = expected.select(*keys, F.col(value).alias("_ev"), *( [F.col(flag).alias("_ef")] if flag else []),
                        F.lit(True).alias("_ein"))
    a = actual.select(*keys, F.col(value).alias("_av"), *( [F.col(flag).alias("_af")] if flag else []),
                      F.lit(True).alias("_ain"))
    cond = [e[k].eqNullSafe(a[k]) for k in keys]
    joined = e.join(a, cond, "full_outer").select(
        *[F.coalesce(e[k], a[k]).alias(k) for k in keys], "_ev", "_av", "_ein", "_ain",
        *(["_ef", "_af"] if flag else []))
    both_nan = F.isnan("_ev") & F.isnan("_av")
    close = F.abs(F.col("_av") - F.col("_ev")) <= F.lit(atol) + F.lit(rtol) * F.abs(F.col("_ev"))
    values_match = both_nan | F.coalesce(close & ~F.isnan("_ev") & ~F.isnan("_av"), F.lit(False)) \
        | (F.col("_ev").isNull() & F.col("_av").isNull())
    if flag:
        values_match = values_match & F.col("_ef").eqNullSafe(F.col("_af"))
    matched = F.col("_ein").isNotNull() & F.col("_ain").isNotNull() & values_match
    status = (F.when(F.col("_ain").isNull(), F.lit("missing"))
              .when(F.col("_ein").isNull(), F.lit("extra"))
              .otherwise(F.lit("changed")))
    return (joined.filter(~matched)
            .select(*keys, status.alias("status"),
                    F.col("_ev").alias(f"expected_{value}"), F.col("_av").alias(f"actual_{value}")))


def changed_values(expected: DataFrame, actual: DataFrame, keys: Sequence[str], rtol: float = 1e-5,
                   atol: float = 0.0) -> DataFrame:
    """Every value that differs between two keyed tables, over all their columns.

    Rows are paired by ``keys``, null equal to null; a key may occur once per
    table.  Numbers agree when they are equal, or finite and no further apart
    than ``atol + rtol * abs(expected)``.  Other values agree when they are
    equal as they are.  Null agrees only with null and NaN only with NaN.
    Names and types are checked before any job runs.

    Returns the keys, ``status``, ``field`` and the two values, as numbers or
    as text.  A key that one side lacks has one row without a field, whose
    status says that it is ``missing`` from actual or ``extra`` in it.
    """
    check_same_columns(expected, actual)
    values = [f for f in actual.schema.fields if f.name not in keys]
    sides = [df.select(*[F.col(k).alias(f"{side}_{n}") for n, k in enumerate(keys)], F.struct(
        *[f.name for f in values], F.lit(True).alias("_held")).alias(side)) for side, df in (("e", expected), ("a", actual))]
    paired = sides[0].join(sides[1], [F.col(f"e_{n}").eqNullSafe(F.col(f"a_{n}")) for n in range(len(keys))], "full_outer")

    def finite(c: Column) -> Column:
        return ~F.isnan(c) & (F.abs(c) != float("inf"))

    def difference(f: T.StructField) -> Column:
        e, a = F.col("e")[f.name], F.col("a")[f.name]
        differs, nothing = ~e.eqNullSafe(a), F.lit(None)
        if isinstance(f.dataType, T.NumericType):
            x, y = e.cast("double"), a.cast("double")
            near = finite(x) & finite(y) & (F.abs(y - x) <= atol + rtol * F.abs(x))
            differs, shown = differs & ~F.coalesce(near, F.lit(False)), (x, y, nothing, nothing)
        elif isinstance(f.dataType, (T.StructType, T.ArrayType)):
            shown = nothing, nothing, F.to_json(e), F.to_json(a)
        else:
            shown = nothing, nothing, e.cast("string"), a.cast("string")
        return F.when(differs, _difference("changed", f.name, *shown))

    both = F.col("e").isNotNull() & F.col("a").isNotNull()
    one_side = F.when(F.col("a").isNull(), _difference("missing")).otherwise(_difference("extra"))
    found = F.when(both, F.array_compact(F.array(*map(difference, values)))).otherwise(F.array(one_side)) \
        if values else F.when(~both, F.array(one_side))
    return (paired.select(*[F.coalesce(f"a_{n}", f"e_{n}").alias(k) for n, k in enumerate(keys)],
                          F.explode(found).alias("_d")).select(*keys, "_d.*"))


def _difference(status: str, field: str | None = None, *shown: Column) -> Column:
    kinds = {"expected_number": "double", "actual_number": "double", "expected_text": "string", "actual_text": "string"}
    return F.struct(F.lit(status).alias("status"), F.lit(field).cast("string").alias("field"),
                    *[value.cast(kind).alias(name) for (name, kind), value in
                      zip(kinds.items(), shown or [F.lit(None)] * len(kinds))])


def partition_fingerprints(df: DataFrame, partition_col: str = "dt") -> DataFrame:
    """A 64-bit order-free fingerprint of each partition's multiset of rows.

    Each row is hashed (64-bit xxhash over all columns, with NaN and null
    normalised so equal rows hash equal) and the hashes are summed modulo
    2^64.  A sum does not depend on row order or file split, is computed as
    a partial aggregate per task, and changes when any row is added, removed
    or changed, except with chance about 2^-64.
    """
    norm = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            # One bit pattern for NaN; -0.0 and 0.0 are equal values.
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        norm.append(c)
        if f.nullable:
            norm.append(F.col(f.name).isNull())  # the hash itself passes over nulls
    row_hash = F.xxhash64(*norm).cast("decimal(20,0)")
    two64 = F.lit("18446744073709551616").cast("decimal(20,0)")
    return (df.groupBy(partition_col)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash).alias("_s"))
            .select(partition_col, "rows", F.pmod(F.col("_s"), two64).alias("_m"))
            .select(partition_col, "rows",
                    F.when(F.col("_m") >= F.lit("9223372036854775808").cast("decimal(20,0)"), F.col("_m") - two64)
                    .otherwise(F.col("_m")).cast("bigint").alias("fingerprint")))
