"""The snapshot load on small rows built here: stamping, contracts, partition
replacement, evolution, replacement and the run log."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import batch as B
from tidemark.operators import runs as R
from tidemark.operators import schema as S
from tidemark.operators import tables as TB
from tidemark.plans.job import LaunchRejected, Warehouse, apply_launches, read_targets, run_snapshot_job
from tidemark.sources.tables import SNAPSHOT_SCHEMA, TXN_SCHEMA

GOLDEN_DAY = dt.date(2023, 9, 1)
ROWS_SCHEMA = "bar double, foo string, dt date"


def golden(spark):
    """The sample batch: three rows carrying an old date that the load replaces."""
    old = dt.date(2020, 1, 1)
    return spark.createDataFrame([(1.0, "foo", old), (2.0, "bar", old), (3.0, "baz", old)], ROWS_SCHEMA)


def spec_at(tmp_path, name="sample_data", schema=SNAPSHOT_SCHEMA, parts=("dt",), db="dev"):
    return TB.TableSpec(db + "_" + tmp_path.name.replace("-", "_"), name, str(tmp_path / name), schema, parts)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_case(spark, tmp_path):
    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    batch = B.stamp_execution_date(golden(spark), "2023-09-01")
    TB.overwrite_partitions(spark, batch, spec)
    got = rows_of(TB.read_by_name(spark, spec))
    assert got == [(1.0, "foo", GOLDEN_DAY), (2.0, "bar", GOLDEN_DAY), (3.0, "baz", GOLDEN_DAY)]
    m = B.mean_metric(batch).first()
    assert (m["metric"], m["value"], m["used_fallback"]) == ("avg_bar", 2.0, False)


def test_rerun_second_date_and_smaller_batch(spark, tmp_path):
    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    for _ in range(2):
        TB.overwrite_partitions(spark, B.stamp_execution_date(golden(spark), "2023-09-01"), spec)
    assert TB.read_by_name(spark, spec).count() == 3
    TB.overwrite_partitions(spark, B.stamp_execution_date(golden(spark), "2023-09-08"), spec)
    assert TB.read_by_name(spark, spec).count() == 6
    one = spark.createDataFrame([(9.0, "only", None)], ROWS_SCHEMA)
    TB.overwrite_partitions(spark, B.stamp_execution_date(one, "2023-09-01"), spec)
    by_day = {r["dt"]: r["n"] for r in TB.read_by_name(spark, spec).groupBy("dt").agg(F.count("*").alias("n")).collect()}
    assert by_day == {GOLDEN_DAY: 1, dt.date(2023, 9, 8): 3}


def test_empty_batch_changes_nothing(spark, tmp_path):
    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    TB.overwrite_partitions(spark, B.stamp_execution_date(golden(spark), "2023-09-01"), spec)
    empty = spark.createDataFrame([], ROWS_SCHEMA)
    TB.overwrite_partitions(spark, B.stamp_execution_date(empty, "2023-09-01"), spec)
    assert TB.read_by_name(spark, spec).count() == 3
    m = B.mean_metric(empty).first()
    assert m["value"] == 1.0 and m["used_fallback"] is True


@pytest.mark.parametrize("bars,value,fallback", [
    ([1.0, None, 3.0], 2.0, False),
    ([None, None], 1.0, True),
    ([1.0, float("nan")], float("nan"), False),
    ([1.0, 1.0], 1.0, False),
])
def test_mean_fallback_rules(spark, bars, value, fallback):
    df = spark.createDataFrame([(b, "x", GOLDEN_DAY) for b in bars], ROWS_SCHEMA)
    m = B.mean_metric(df).first()
    assert m["used_fallback"] is fallback
    assert (math.isnan(m["value"]) and math.isnan(value)) or m["value"] == value


def test_null_label_fails_and_keeps_old_rows(spark, tmp_path):
    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    TB.overwrite_partitions(spark, B.stamp_execution_date(golden(spark), "2023-09-01"), spec)
    bad = spark.createDataFrame([(5.0, None, None), (6.0, "ok", None)], ROWS_SCHEMA)
    with pytest.raises(Exception, match="null value in required column foo"):
        TB.overwrite_partitions(spark, B.stamp_execution_date(bad, "2023-09-01"), spec)
    assert rows_of(TB.read_by_name(spark, spec)) == rows_of(B.stamp_execution_date(golden(spark), "2023-09-01"))


def test_wrong_types_fail_before_any_job(spark):
    ints = spark.createDataFrame([(1, "a", GOLDEN_DAY)], "bar int, foo string, dt date")
    with pytest.raises(S.SchemaMismatch, match="bar: int is not double"):
        S.enforce_schema(ints, SNAPSHOT_SCHEMA)
    missing = spark.createDataFrame([("a", GOLDEN_DAY)], "foo string, dt date")
    with pytest.raises(S.SchemaMismatch, match="bar"):
        S.enforce_schema(missing, SNAPSHOT_SCHEMA)
    # Widening within a family and atomic values into text are accepted.
    widened = spark.createDataFrame([(1.5, 7, GOLDEN_DAY)], "bar float, foo int, dt date")
    assert S.enforce_schema(widened, SNAPSHOT_SCHEMA).schema["foo"].dataType == T.StringType()


def test_extra_and_reordered_columns_are_projected(spark):
    df = spark.createDataFrame([(GOLDEN_DAY, "x", 1.0, "extra")], "dt date, foo string, bar double, z string")
    assert S.project_to_schema(df, SNAPSHOT_SCHEMA).columns == ["bar", "foo", "dt"]


def test_typed_rows_from_tuples_rejects_null_label(spark):
    ok = S.typed_rows(spark, [(1.0, "a", GOLDEN_DAY)], SNAPSHOT_SCHEMA)
    assert ok.count() == 1
    with pytest.raises(Exception):
        S.typed_rows(spark, [(1.0, None, GOLDEN_DAY)], SNAPSHOT_SCHEMA)


def test_contract_gains_a_column_and_keeps_it_after_reregistration(spark, tmp_path):
    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    TB.overwrite_partitions(spark, B.stamp_execution_date(golden(spark), "2023-09-01"), spec)
    v2 = T.StructType(SNAPSHOT_SCHEMA.fields[:2] + [T.StructField("weight", T.IntegerType(), True)]
                      + SNAPSHOT_SCHEMA.fields[2:])
    batch = spark.createDataFrame([(7.0, "new", 3, None)], "bar double, foo string, weight int, dt date")
    TB.evolve_schema(spark, B.stamp_execution_date(batch, "2023-09-08"), spec.with_schema(v2))
    got = {r["dt"]: r["weight"] for r in TB.read_by_name(spark, spec).collect()}
    assert got[GOLDEN_DAY] is None and got[dt.date(2023, 9, 8)] == 3
    # A second catalog entry over the same files, as a new session would make.
    again = TB.TableSpec(spec.database + "_again", spec.name, spec.path, SNAPSHOT_SCHEMA, ("dt",))
    registered = TB.register_table(spark, again)
    assert "weight" in registered.schema.fieldNames()
    assert TB.read_by_name(spark, again).filter(F.col("weight") == 3).count() == 1


def test_changed_column_type_fails_before_writing(spark, tmp_path):
    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    TB.overwrite_partitions(spark, B.stamp_execution_date(golden(spark), "2023-09-01"), spec)
    as_text = T.StructType([T.StructField("bar", T.StringType(), True)] + SNAPSHOT_SCHEMA.fields[1:])
    batch = spark.createDataFrame([("1.0", "x", None)], "bar string, foo string, dt date")
    with pytest.raises(S.SchemaMismatch, match="bar"):
        TB.evolve_schema(spark, B.stamp_execution_date(batch, "2023-09-08"), spec.with_schema(as_text))
    assert TB.read_by_name(spark, spec).count() == 3


def test_text_dates_round_trip_as_text(spark, tmp_path):
    spec = TB.TableSpec("tx_" + tmp_path.name.replace("-", "_"), "sample_transactions",
                        str(tmp_path / "tx"), TXN_SCHEMA, ("date",))
    # Five sample transaction lines, numbers given as text.
    rows = [("314", "S101", "100", "10", "20210101"), ("314", "S101", "99", "11", "20210102"),
            ("314", "S101", "96", "12", "20210103"), ("314", "S101", "91", "13", "20210104"),
            ("314", "S101", "84", "14", "20210105")]
    TB.replace_table(spark, spark.createDataFrame(rows, TXN_SCHEMA), spec, str(tmp_path / "staging"))
    back = TB.read_by_name(spark, spec)
    assert back.schema["date"].dataType == T.StringType()
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_failed_replacement_keeps_old_table(spark, tmp_path):
    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    TB.overwrite_partitions(spark, B.stamp_execution_date(golden(spark), "2023-09-01"), spec)
    bad = spark.createDataFrame([(1.0, None, GOLDEN_DAY)], ROWS_SCHEMA)
    with pytest.raises(Exception):
        TB.replace_table(spark, bad, spec, str(tmp_path / "staging"))
    assert TB.read_by_name(spark, spec).count() == 3


def test_replacement_read_from_its_own_table(spark, tmp_path):
    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    TB.overwrite_partitions(spark, B.stamp_execution_date(golden(spark), "2023-09-01"), spec)
    TB.overwrite_partitions(spark, B.stamp_execution_date(golden(spark), "2023-09-08"), spec)
    narrow = T.StructType(SNAPSHOT_SCHEMA.fields[1:])
    batch = TB.read_by_name(spark, spec).filter(F.col("dt") == GOLDEN_DAY).select("foo", "dt")
    out = TB.replace_table(spark, batch, spec.with_schema(narrow), str(tmp_path / "staging"))
    back = TB.read_by_name(spark, out)
    assert back.columns == ["foo", "dt"] and back.count() == 3


def test_register_rejects_another_location(spark, tmp_path):
    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    TB.register_table(spark, spec)
    moved = TB.TableSpec(spec.database, spec.name, str(tmp_path / "elsewhere"), SNAPSHOT_SCHEMA, ("dt",))
    with pytest.raises(ValueError, match="stored at"):
        TB.register_table(spark, moved)


def _launch(spark, **over):
    # Launch parameters made up for this test.
    base = dict(launch_id=1, task_name="SnapshotTask", env="dev", execution_date="2023-9-1", database="dev",
                input_table="sample_transactions", input_path="mem://in", output_table="sample_data",
                output_path="mem://out", sku_filter=None, store_filter=None,
                model_kwargs={"max_iter": 1000, "learning_rate": 0.1, "tol": 0.0001},
                experiment="/Shared/sample", batch_id=7, requested_at=dt.datetime(2023, 9, 2, 7, 0))
    base.update(over)
    schema = ("launch_id bigint, task_name string, env string, execution_date string, database string, "
              "input_table string, input_path string, output_table string, output_path string, "
              "sku_filter array<string>, store_filter array<string>, "
              "model_kwargs struct<max_iter:int,learning_rate:double,tol:double>, experiment string, "
              "batch_id bigint, requested_at timestamp_ntz")
    return spark.createDataFrame([tuple(base.values())], schema)


def _batches(spark, rows):
    return spark.createDataFrame(rows, "batch_id bigint, foo string, dt date, bar double")


def test_snapshot_job_runs_and_logs_once_per_launch(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), "w" + tmp_path.name.replace("-", "_") + "_")
    batches = _batches(spark, [(7, "foo", None, 1.0), (7, "bar", None, 2.0), (7, "baz", None, 3.0)])
    spec = run_snapshot_job(spark, _launch(spark), batches, wh)
    assert rows_of(TB.read_by_name(spark, spec).select("dt").distinct()) == [(GOLDEN_DAY,)]
    runs = spark.table(wh.runs().qualified).collect()
    assert len(runs) == 1 and runs[0]["metrics"] == {"avg_bar": 2.0}
    assert runs[0]["params"] == {"max_iter": "1000", "learning_rate": "0.1", "tol": "1.0E-4"}
    assert runs[0]["tags"]["execution_date"] == "2023-09-01"
    # The same launch again: same rows, a second run with its own id.
    run_snapshot_job(spark, _launch(spark), batches, wh)
    assert TB.read_by_name(spark, spec).count() == 3
    assert spark.table(wh.runs().qualified).select("run_id").distinct().count() == 2


def test_snapshot_job_rejects_bad_launches_before_writing(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), "w" + tmp_path.name.replace("-", "_") + "_")
    batches = _batches(spark, [(7, "foo", None, 1.0)])
    for bad in (dict(env="Prod"), dict(env=None), dict(execution_date="2023-02-30"),
                dict(execution_date="07/03/2023")):
        with pytest.raises(LaunchRejected):
            run_snapshot_job(spark, _launch(spark, **bad), batches, wh)
    assert not spark.catalog.databaseExists(wh.prefix + "dev")


def test_snapshot_job_null_label_records_no_run(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), "w" + tmp_path.name.replace("-", "_") + "_")
    good = _batches(spark, [(7, "foo", None, 1.0)])
    run_snapshot_job(spark, _launch(spark), good, wh)
    bad = _batches(spark, [(8, None, None, 1.0)])
    with pytest.raises(Exception):
        run_snapshot_job(spark, _launch(spark, launch_id=2, batch_id=8), bad, wh)
    assert spark.table(wh.runs().qualified).count() == 1
    assert spark.table(wh.target("dev", "sample_data").qualified).count() == 1


def test_replay_matches_one_by_one_and_is_repeatable(spark, tmp_path):
    seed = spark.createDataFrame([(1.0, "old", GOLDEN_DAY), (2.0, "old", dt.date(2023, 9, 8))], ROWS_SCHEMA)
    batches = _batches(spark, [(1, "a", None, 10.0), (2, "b", None, 20.0), (3, None, None, 30.0),
                               (5, "e", None, 50.0), (5, "e", None, 50.0)])
    t0 = dt.datetime(2023, 9, 2)
    launches = (_launch(spark, launch_id=1, batch_id=1, requested_at=t0)
                .unionByName(_launch(spark, launch_id=2, batch_id=2, requested_at=t0 + dt.timedelta(hours=1)))
                .unionByName(_launch(spark, launch_id=3, batch_id=3, requested_at=t0 + dt.timedelta(hours=2)))
                .unionByName(_launch(spark, launch_id=4, batch_id=4, requested_at=t0 + dt.timedelta(hours=3)))
                .unionByName(_launch(spark, launch_id=5, batch_id=5, env="qa", requested_at=t0))
                .unionByName(_launch(spark, launch_id=6, batch_id=5, execution_date="2023-09-08",
                                     output_table="other", requested_at=t0)))
    wh = Warehouse(str(tmp_path / "wh"), "w" + tmp_path.name.replace("-", "_") + "_")
    for _ in range(2):
        _, logged = apply_launches(spark, launches, batches, seed, wh)
    state = rows_of(read_targets(spark, wh))
    assert state == sorted([
        ("dev", "other", 1.0, "old", GOLDEN_DAY), ("dev", "other", 50.0, "e", dt.date(2023, 9, 8)),
        ("dev", "other", 50.0, "e", dt.date(2023, 9, 8)),
        ("dev", "sample_data", 2.0, "old", dt.date(2023, 9, 8)), ("dev", "sample_data", 20.0, "b", GOLDEN_DAY),
    ])
    # Launches 1, 2, 4 (empty batch) and 6 succeed; a repeated replay logs nothing new.
    assert spark.table(wh.runs().qualified).count() == 4


def test_run_records_append_and_search(spark, tmp_path):
    spec = R.run_table("runs_" + tmp_path.name.replace("-", "_"), "runs", str(tmp_path / "runs"))
    one = _launch(spark).withColumn("avg_bar", F.lit(2.0))
    R.append_runs(spark, R.launch_run_records(one, "t1", {"avg_bar": F.col("avg_bar")}), spec)
    R.append_runs(spark, R.launch_run_records(one, "t2", {"avg_bar": F.col("avg_bar")}), spec)
    runs = spark.table(spec.qualified).withColumn("status", F.lit("FINISHED"))
    assert R.search_runs(runs, "/Shared/sample").count() == 2
    assert R.search_runs(runs, "/Shared/unknown").count() == 0


def test_dev_and_staging_filters_on_sample_transactions(spark):
    # The five sample lines plus one line each for another SKU, another store and no SKU.
    rows = [("314", "S101", "100", "10", "20210101"), ("314", "S101", "99", "11", "20210102"),
            ("314", "S101", "96", "12", "20210103"), ("314", "S101", "91", "13", "20210104"),
            ("314", "S101", "84", "14", "20210105"), ("999", "S101", "5", "1", "20210105"),
            ("314", "S102", "7", "1", "20210105"), (None, "S101", "8", "1", "20210105")]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    dev = B.filter_allow_lists(df, ["314"], None)
    staging = B.filter_allow_lists(df, ["314"], ["S101"])
    assert dev.count() == 6 and dev.filter(F.col("store") == "S102").count() == 1
    assert sorted(tuple(r) for r in staging.collect()) == sorted(rows[:5])


def test_empty_text_partition_value_fails_the_write(spark, tmp_path):
    spec = TB.TableSpec("tx_" + tmp_path.name.replace("-", "_"), "lines", str(tmp_path / "tx"), TXN_SCHEMA, ("date",))
    # A line with an empty date text, made up for this test.
    df = spark.createDataFrame([("1", "S1", "1", "1", "")], TXN_SCHEMA)
    with pytest.raises(Exception, match="empty text in partition column date"):
        TB.overwrite_partitions(spark, df, spec)


def test_single_job_and_replay_share_targets(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), "w" + tmp_path.name.replace("-", "_") + "_")
    seed = spark.createDataFrame([(1.0, "old", GOLDEN_DAY), (2.0, "old", dt.date(2023, 9, 8))], ROWS_SCHEMA)
    batches = _batches(spark, [(7, "a", None, 10.0), (8, "b", None, 20.0)])
    run_snapshot_job(spark, _launch(spark), batches, wh, seed)
    later = _launch(spark, launch_id=2, batch_id=8, execution_date="2023-09-08",
                    requested_at=dt.datetime(2023, 9, 9))
    apply_launches(spark, later, batches, seed, wh)
    assert rows_of(read_targets(spark, wh)) == [("dev", "sample_data", 10.0, "a", GOLDEN_DAY),
                                                ("dev", "sample_data", 20.0, "b", dt.date(2023, 9, 8))]
    assert spark.table(wh.runs().qualified).count() == 2


def test_evolved_schema_survives_a_new_session(spark, tmp_path):
    import subprocess
    import sys
    from pathlib import Path

    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    TB.overwrite_partitions(spark, B.stamp_execution_date(golden(spark), "2023-09-01"), spec)
    v2 = T.StructType(SNAPSHOT_SCHEMA.fields[:2] + [T.StructField("weight", T.IntegerType(), True)]
                      + SNAPSHOT_SCHEMA.fields[2:])
    batch = spark.createDataFrame([(7.0, "new", 3, None)], "bar double, foo string, weight int, dt date")
    TB.evolve_schema(spark, B.stamp_execution_date(batch, "2023-09-08"), spec.with_schema(v2))
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).resolve().parents[1])!r})
from pyspark.sql import SparkSession
from tidemark.operators import tables as TB
from tidemark.sources.tables import SNAPSHOT_SCHEMA
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate())
spec = TB.TableSpec("fresh", "sample_data", {spec.path!r}, SNAPSHOT_SCHEMA, ("dt",))
TB.register_table(spark, spec)
rows = sorted((r["foo"], r["weight"]) for r in spark.table(spec.qualified).collect())
print("ROWS", rows)
"""
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    line = [ln for ln in out.stdout.splitlines() if ln.startswith("ROWS")]
    assert line, out.stderr[-2000:]
    assert line[0] == "ROWS [('bar', None), ('baz', None), ('foo', None), ('new', 3)]"


def test_register_accepts_another_spelling_of_the_same_location(spark, tmp_path):
    spec = spec_at(tmp_path)
    TB.register_table(spark, spec)
    same = TB.TableSpec(spec.database, spec.name, "file://" + spec.path, SNAPSHOT_SCHEMA, ("dt",))
    TB.register_table(spark, same)
