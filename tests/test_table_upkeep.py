"""Struct columns that gain fields, and merging the files that small appends leave."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import compaction as C
from tidemark.operators import tables as TB
from tidemark.operators.schema import SchemaMismatch


def nested_spec(tmp_path, name: str, fields: str) -> TB.TableSpec:
    schema = StructType.fromDDL(f"id int, info struct<{fields}>, dt date")
    return TB.TableSpec(name, "rows", str(tmp_path / "rows"), schema)


def load(spark, spec, *rows):
    schema = spec.schema.fieldNames()
    text = spark.createDataFrame(list(rows), "id int, info string, dt string")
    batch = text.select("id", F.from_json("info", spec.schema["info"].dataType).alias("info"), F.to_date("dt").alias("dt"))
    return TB.evolve_schema(spark, batch.select(*schema), spec)


OLD = "`max iter`: int, parts: array<struct<a: int>>"
NEW = "`max iter`: int, parts: array<struct<a: int, b: string>>, tags: map<string, struct<c: int>>"


def test_structs_merge_at_any_depth(spark, tmp_path):
    old, new = nested_spec(tmp_path, "merge_depth", OLD), nested_spec(tmp_path, "merge_depth", NEW)
    load(spark, old, (1, '{"max iter": 5, "parts": [{"a": 1}]}', "2024-01-01"), (2, None, "2024-01-01"))
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{old.path}/dt=*/*.parquet")}
    load(spark, new, (3, '{"parts": [{"a": 2, "b": "x"}], "tags": {"k": {"c": 9}}}', "2024-01-02"))
    load(spark, old, (4, '{"max iter": 7, "parts": [{"a": 3}]}', "2024-01-03"))

    again = TB.register_table(spark, nested_spec(tmp_path, "merge_depth_again", OLD))  # as a new session would
    for table in (TB.read_by_name(spark, old), TB.read_by_path(spark, old), TB.read_by_name(spark, again)):
        assert table.schema["info"].dataType.simpleString() == StructType.fromDDL(
            f"info struct<{NEW}>")["info"].dataType.simpleString()
        got = {r["id"]: r["info"] and r["info"].asDict(recursive=True) for r in table.collect()}
        assert got == {
            1: {"max iter": 5, "parts": [{"a": 1, "b": None}], "tags": None},
            2: None,
            3: {"max iter": None, "parts": [{"a": 2, "b": "x"}], "tags": {"k": {"c": 9}}},
            4: {"max iter": 7, "parts": [{"a": 3, "b": None}], "tags": None}}
    assert before == {f: os.stat(f).st_mtime_ns for f in before}


def test_an_empty_batch_still_widens_the_struct(spark, tmp_path):
    old = nested_spec(tmp_path, "merge_empty", "a: int")
    load(spark, old, (1, '{"a": 1}', "2024-01-01"))
    load(spark, nested_spec(tmp_path, "merge_empty", "b: int"))
    for name in ("merge_empty", "merge_empty_again"):
        table = TB.register_table(spark, nested_spec(tmp_path, name, "b: int"))
        assert table.schema["info"].dataType.simpleString() == "struct<a:int,b:int>"
        assert TB.read_by_name(spark, table).first()["info"].asDict() == {"a": 1, "b": None}


@pytest.mark.parametrize("fields,named", [("a: string", "info.a"), ("a: int, b: int not null", "info.b")])
def test_changed_or_required_nested_fields_fail_before_writing(spark, tmp_path, fields, named):
    old = nested_spec(tmp_path, "merge_changed", "a: int")
    load(spark, old, (1, '{"a": 1}', "2024-01-01"))
    with pytest.raises(SchemaMismatch, match=named):
        load(spark, nested_spec(tmp_path, "merge_changed", fields), (2, '{"a": "x"}', "2024-01-01"))
    assert TB.read_by_name(spark, old).select("id", "info.a").collect() == [(1, 1)]
    spark.sql("DROP TABLE merge_changed.rows")


def appended(spark, tmp_path, name: str) -> TB.TableSpec:
    """A table with partitions of 5, 3 and 1 files; one value looks like a number, one needs escapes in paths."""
    spec = TB.TableSpec(name, "rows", str(tmp_path / "rows"), StructType.fromDDL("n int, kind string"), ("kind",))
    TB.register_table(spark, spec)
    for n in range(5):
        kinds = ["007"] + ["/a b%=é"] * (n < 3) + ["once"] * (n < 1)
        TB.append_rows(spark, spark.createDataFrame([(n, k) for k in kinds], spec.schema), spec)
    return spec


def rows_and_files(spark, spec):
    rows = sorted(tuple(r) for r in TB.read_by_name(spark, spec).select("n", "kind").collect())
    assert rows == sorted(tuple(r) for r in TB.read_declared_table(spark, spec).collect())
    return rows, {r["kind"]: r["files"] for r in C.partition_files(spark, spec).collect()}


def test_compaction_merges_files_and_keeps_rows(spark, tmp_path):
    spec = appended(spark, tmp_path, "compact_rows")
    rows, files = rows_and_files(spark, spec)
    assert files == {"007": 5, "/a b%=é": 3, "once": 1}
    once = glob.glob(f"{spec.path}/kind=once/*.parquet")
    C.compact_partitions(spark, spec)
    assert rows_and_files(spark, spec) == (rows, {"007": 1, "/a b%=é": 1, "once": 1})
    assert glob.glob(f"{spec.path}/kind=once/*.parquet") == once
    stored = sorted(glob.glob(f"{spec.path}/kind=*/*.parquet"))
    C.compact_partitions(spark, spec)
    assert sorted(glob.glob(f"{spec.path}/kind=*/*.parquet")) == stored


def test_large_partitions_keep_several_files(spark, tmp_path):
    spec = appended(spark, tmp_path, "compact_large")
    rows, _ = rows_and_files(spark, spec)
    C.compact_partitions(spark, spec, rows_per_file=2)
    after, files = rows_and_files(spark, spec)
    assert after == rows and files["007"] <= 3 and files["/a b%=é"] <= 2


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_no_row_is_lost_when_compaction_stops(spark, tmp_path, monkeypatch, moves):
    spec = appended(spark, tmp_path, f"compact_stop_{moves}")
    rows, _ = rows_and_files(spark, spec)
    move, left = C._move, [moves]

    def stopping(*args):
        if not left[0]:
            raise OSError("stopped")
        left[0] -= 1
        move(*args)

    monkeypatch.setattr(C, "_move", stopping)
    with pytest.raises(OSError, match="stopped"):
        C.compact_partitions(spark, spec)
    monkeypatch.setattr(C, "_move", move)
    TB.append_rows(spark, spark.createDataFrame([(9, "007"), (9, "/a b%=é")], spec.schema), spec)
    C.compact_partitions(spark, spec)
    assert rows_and_files(spark, spec) == (
        sorted(rows + [(9, "007"), (9, "/a b%=é")]), {"007": 1, "/a b%=é": 1, "once": 1})
