"""Versioned table contracts: diffs, evolution rules, DDL and conformance.

The contract table has one row per field of a version.  Rules compare a
version with the one before it through self-joins on (table, version - 1,
field name), expressed as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.schema import type_compatible
from tidemark.sources.tables import parse_type


def _fields(contracts: DataFrame) -> DataFrame:
    return contracts.select("table_name", "version", "position", "field_name", "field_type",
                            "nullable", "is_partition").dropDuplicates(["table_name", "version", "position"])


def _consecutive(contracts: DataFrame) -> DataFrame:
    """Pairs of (table, v-1, v) for every version with a predecessor."""
    versions = _fields(contracts).select("table_name", "version").distinct()
    prev = versions.select("table_name", F.col("version").alias("from_version"))
    return (versions.withColumnRenamed("version", "to_version")
            .join(prev, ["table_name"])
            .filter(F.col("from_version") == F.col("to_version") - 1))


def _field_pairs(contracts: DataFrame) -> DataFrame:
    """Every field of v-1 or v, side by side, for consecutive versions."""
    f = _fields(contracts)
    pairs = _consecutive(contracts)
    old = f.select("table_name", F.col("version").alias("from_version"), "field_name",
                   F.col("field_type").alias("old_type"), F.col("nullable").alias("old_nullable"),
                   F.col("is_partition").alias("old_partition"))
    new = f.select("table_name", F.col("version").alias("to_version"), "field_name",
                   F.col("field_type").alias("new_type"), F.col("nullable").alias("new_nullable"),
                   F.col("is_partition").alias("new_partition"))
    old_p = pairs.join(old, ["table_name", "from_version"])
    new_p = pairs.join(new, ["table_name", "to_version"])
    return old_p.join(new_p, ["table_name", "from_version", "to_version", "field_name"], "full_outer")


def schema_diff(contracts: DataFrame) -> DataFrame:
    """Field-level changes between consecutive versions of each contract."""
    p = _field_pairs(contracts)
    change = (F.when(F.col("old_type").isNull(), F.lit("added"))
              .when(F.col("new_type").isNull(), F.lit("dropped"))
              .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
              .when(F.col("old_nullable") != F.col("new_nullable"), F.lit("nullability"))
              .when(F.col("old_partition") != F.col("new_partition"), F.lit("partition")))
    return (p.select("table_name", "from_version", "to_version", "field_name", change.alias("change"),
                     "old_type", "new_type")
            .filter(F.col("change").isNotNull()))


def evolution_check(contracts: DataFrame) -> DataFrame:
    """Whether each version may replace its predecessor on a stored table.

    Rules, first broken one named: a type change (widening included), a
    change of partition fields, an added required field, a dropped required
    field, a field tightened from nullable to required.
    """
    p = _field_pairs(contracts)
    both = F.col("old_type").isNotNull() & F.col("new_type").isNotNull()
    added = F.col("old_type").isNull()
    dropped = F.col("new_type").isNull()
    part_old = F.coalesce(F.col("old_partition"), F.lit(False))
    part_new = F.coalesce(F.col("new_partition"), F.lit(False))
    per = p.groupBy("table_name", F.col("to_version").alias("version")).agg(
        F.max(both & (F.col("old_type") != F.col("new_type"))).alias("type_change"),
        F.max(part_old != part_new).alias("partition_change"),
        F.max(added & ~F.col("new_nullable")).alias("required_added"),
        F.max(dropped & ~F.col("old_nullable")).alias("required_dropped"),
        F.max(both & F.col("old_nullable") & ~F.col("new_nullable")).alias("tightened"),
    )
    reason = F.lit(None).cast("string")
    for rule in reversed(("type_change", "partition_change", "required_added", "required_dropped", "tightened")):
        reason = F.when(F.coalesce(F.col(rule), F.lit(False)), F.lit(rule)).otherwise(reason)
    return per.select("table_name", "version", reason.isNull().alias("allowed"), reason.alias("reason"))


def contract_ddl(contracts: DataFrame) -> DataFrame:
    """Each contract version as a column list and a partition list."""
    f = _fields(contracts)
    col = F.concat(F.col("field_name"), F.lit(" "), F.upper("field_type"),
                   F.when(~F.col("nullable"), F.lit(" NOT NULL")).otherwise(F.lit("")))
    # A group is one contract version's fields: a few dozen at most.
    ordered = F.sort_array(F.collect_list(F.struct("position", col.alias("ddl"), "field_name", "is_partition")))
    return (f.groupBy("table_name", "version").agg(ordered.alias("_f"))
            .select("table_name", "version",
                    F.array_join(F.transform("_f", lambda x: x["ddl"]), ", ").alias("columns"),
                    F.array_join(F.transform(F.filter("_f", lambda x: x["is_partition"]),
                                             lambda x: x["field_name"]), ", ").alias("partitions"),
                    F.size("_f").cast("int").alias("fields")))


def effective_schema(contracts: DataFrame) -> DataFrame:
    """The schema a stored table has after applying allowed versions in order.

    Versions apply from 1 while each is allowed; the first rejected version
    stops the chain.  A field dropped by a later version stays stored, with
    the type and nullability of the last applied version that held it.
    """
    f = _fields(contracts)
    checks = evolution_check(contracts)
    first_rejected = (checks.filter(~F.col("allowed")).groupBy("table_name")
                      .agg(F.min("version").alias("stop")))
    applied = (f.join(first_rejected, "table_name", "left")
               .filter(F.col("stop").isNull() | (F.col("version") < F.col("stop"))))
    last_version = applied.groupBy("table_name").agg(F.max("version").alias("last"))
    latest_field = F.max(F.struct("version", "field_type"))
    return (applied.groupBy("table_name", "field_name").agg(
                latest_field.alias("_l"), F.min("version").alias("since_version"))
            .join(last_version, "table_name")
            .select("table_name", "field_name", F.col("_l.field_type").alias("field_type"),
                    F.col("since_version").cast("int").alias("since_version"),
                    (F.col("_l.version") == F.col("last")).alias("in_contract")))


def batch_conformance(batch: DataFrame, contracts: DataFrame, table_name: str) -> DataFrame:
    """Check a batch's columns against every version of one contract.

    Presence and type compatibility come from the batch's schema, on the
    driver.  Null counts of every column come from one aggregate pass over
    the batch, whatever the number of versions.
    """
    spark = batch.sparkSession
    schema = batch.schema
    types = {f.name: f.dataType for f in schema.fields}
    null_counts = batch.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in batch.columns])
    counts_long = null_counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field_name"), F.col(c).alias("nulls")) for c in batch.columns])).alias("n")
    ).select("n.*")
    f = _fields(contracts).filter(F.col("table_name") == table_name)
    declared_types = [r["field_type"] for r in f.select("field_type").distinct().collect()]
    compat_rows = []
    for name, dtype in types.items():
        for t in declared_types:
            compat_rows.append((name, t, type_compatible(dtype, parse_type(t))))
    compat = spark.createDataFrame(compat_rows, "field_name string, field_type string, ok boolean")
    present = F.col("ok").isNotNull()
    return (f.join(compat, ["field_name", "field_type"], "left")
            .join(counts_long, "field_name", "left")
            .select("version", "field_name",
                    present.alias("present"),
                    F.coalesce(F.col("ok"), F.lit(False)).alias("type_ok"),
                    F.when(present & ~F.col("nullable"), F.col("nulls")).otherwise(F.lit(0))
                    .cast("bigint").alias("null_rows")))
