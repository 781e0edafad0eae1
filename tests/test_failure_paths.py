"""What happens to stored tables and results when a batch is empty, broken or holds nulls."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import parse_amount, parse_count
from tidemark.operators import compare, runs, tables
from tidemark.operators.ordering import sequence_in_groups
from tidemark.operators.schema import typed_rows
from tidemark.operators.sketches import group_quantiles
from tidemark.plans.job import run_task
from tidemark.sources.tables import SNAPSHOT_SCHEMA, TXN_SCHEMA

ROWS = "x string, y string, dt string"


def test_failed_replacement_keeps_the_old_table(spark, tmp_path):
    spec = tables.TableSpec("replace_failures", "lines", str(tmp_path / "old"), TXN_SCHEMA, ("date",))
    good = spark.createDataFrame([("1", "S1", "2", "3", "20230101")], TXN_SCHEMA)
    stored = tables.replace_table(spark, good, spec, spec.path)
    bad = spark.createDataFrame([("1", "S1", "2", "3", "20230101"), ("2", "S1", "2", "3", "")], TXN_SCHEMA)
    with pytest.raises(Exception, match="empty text in partition column"):
        tables.replace_table(spark, bad, stored, str(tmp_path / "new"))
    assert spark.table(spec.qualified).count() == 1
    again = spark.table(spec.qualified).unionByName(good)  # read from the table that it replaces
    moved = tables.replace_table(spark, again, stored, str(tmp_path / "newer"))
    assert spark.table(spec.qualified).count() == tables.read_declared_table(spark, moved).count() == 2


@pytest.mark.parametrize("before,after", [(("x", None, "d"), (None, "x", "d")), (("a", "b", None), ("a", "c", None))])
def test_differences_with_nulls_are_found(spark, before, after):
    a, b = spark.createDataFrame([before], ROWS), spark.createDataFrame([after], ROWS)
    assert compare.compare_tables(a, b, "dt").count() == 2
    assert compare.copy_count_changes(a, b, partition_col="dt").count() == 2
    assert compare.partition_differences(a, b, "dt").first()["differing"] == 2
    assert compare.compare_tables(a, a, "dt").count() == 0


def test_long_groups_are_numbered_without_gaps(spark):
    reuse = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(600_000).select((F.col("id") % 3 == 0).cast("int").alias("g"), F.xxhash64("id").alias("t"),
                                         "id", F.lit("more").alias("extra"))
        rows = sequence_in_groups(df, "g", ["t", "id"], ["id"], slices=16)
        found = rows.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("seq").alias("d"), F.max("seq").alias("m"))
        assert {(r.g, r.n, r.d, r.m) for r in found.collect()} == {(1, 200_000, 200_000, 200_000),
                                                                  (0, 400_000, 400_000, 400_000)}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)


def test_quantiles_take_the_nearest_rank(spark):
    df = spark.createDataFrame([("a", float(n)) for n in range(13)] + [("b", 1.0)] * 50 + [("b", 2.0)], "g string, v double")
    got = {r.g: tuple(r)[1:] for r in group_quantiles(df, "g", "v", [0.5, 0.95], ["p50", "p95"], slices=5).collect()}
    assert got == {"a": (13, 6.0, 11.0), "b": (51, 1.0, 1.0)}


def test_numbers_may_not_end_in_a_line_break(spark):
    row = spark.createDataFrame([("12\n", "12")], "a string, b string").select(
        parse_amount("a"), parse_count("a"), parse_count("b")).first()
    assert tuple(row) == (None, None, 12)


def test_typed_rows_from_pandas(spark):
    frame = pd.DataFrame({"bar": [1.5, None], "foo": ["a", "b"], "dt": [pd.Timestamp("2023-01-03").date()] * 2})
    typed = typed_rows(spark, frame, SNAPSHOT_SCHEMA)
    assert typed.schema == T.StructType(SNAPSHOT_SCHEMA.fields)
    assert [r.bar for r in typed.orderBy("foo").collect()] == [1.5, None]


def test_added_column_survives_an_empty_batch(spark, tmp_path):
    spec = tables.TableSpec("evolved_empty", "rows", str(tmp_path / "rows"), SNAPSHOT_SCHEMA)
    tables.register_table(spark, spec)
    wider = spec.with_schema(T.StructType([T.StructField("baz", T.LongType()), *SNAPSHOT_SCHEMA.fields]))
    tables.evolve_schema(spark, spark.createDataFrame([], wider.schema), wider)
    spark.sql(f"DROP TABLE {spec.qualified}")
    assert "baz" in tables.register_table(spark, spec).schema.fieldNames()
    assert spark.table(spec.qualified).count() == 0


def test_task_takes_any_batch(spark, tmp_path):
    schema = T.StructType([T.StructField("store", T.StringType(), False), T.StructField("till", T.DoubleType()),
                           T.StructField("day", T.DateType(), False)])
    spec = tables.TableSpec("any_batch", "tills", str(tmp_path / "tills"), schema, ("day",))
    log = runs.run_table("any_batch", "runs", str(tmp_path / "runs"))
    frame = pd.DataFrame({"store": ["a", "a", "b"], "till": [1.0, 3.0, 9.0]})
    common = {"task_name": "tills", "experiment": "/tills", "metric_column": "till"}
    run_task(spark, frame, spec, log, execution_date="2023-1-3", store_filter=["a"], parent_run_id="p1", **common)
    run_task(spark, frame, spec, log, execution_date="2023-01-03", store_filter=[], **common)  # empty: table stays
    assert sorted(r.till for r in spark.table(spec.qualified).collect()) == [1.0, 3.0]
    logged = spark.table(log.qualified)
    assert sorted(r.metrics["avg_till"] for r in logged.collect()) == [1.0, 2.0]
    assert [(r.parent_run_id, r.runs) for r in runs.parent_run_groups(logged).collect()] == [("p1", 1)]
