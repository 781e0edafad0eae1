"""Partitioned external Parquet tables: register, overwrite partitions, evolve, replace.

A table is a name *and* a path.  Data is always written by path, where
Spark honours dynamic partition overwrite, and the catalog entry is then
told about new partitions.  These rules avoid the ways stock Spark loses
data with such tables:

* ``insertInto(overwrite=True)`` ignores dynamic mode and wipes every other
  partition, so it is never used;
* a failed ``saveAsTable`` overwrite leaves neither table nor files, so a
  replacement is staged in full before the old data is touched;
* ``mergeSchema`` on a Parquet write does not change the table, so new
  columns are added with ``ALTER TABLE`` after a type check, and a table
  whose structs gain fields is registered again under the merged type.

Parquet has no transaction log: one writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidemark.operators.schema import (SchemaMismatch, check_types, enforce_schema, merged_type, project_to_schema,
                                       widened)
from tidemark.storage import path_exists, quote_ident, quote_literal


@dataclass(frozen=True)
class TableSpec:
    """A partitioned external table: catalog name, storage path and contract."""

    database: str
    name: str
    path: str
    schema: T.StructType
    partition_cols: tuple[str, ...] = field(default=("dt",))

    @property
    def qualified(self) -> str:
        return f"{quote_ident(self.database)}.{quote_ident(self.name)}"

    def with_schema(self, schema: T.StructType, partition_cols: tuple[str, ...] | None = None) -> "TableSpec":
        return TableSpec(self.database, self.name, self.path, schema,
                         self.partition_cols if partition_cols is None else tuple(partition_cols))


def _exists(spark: SparkSession, spec: TableSpec) -> bool:
    return spark.catalog.tableExists(spec.qualified)


def _normalise(path: str) -> str:
    """One spelling per local path: ``file:/x``, ``file:///x`` and ``/x`` agree."""
    p = path.rstrip("/")
    return re.sub(r"^file:/*", "/", p)


def _added_columns_path(spec: TableSpec) -> str:
    """Empty files that carry the columns added to a table; Spark skips this folder when it reads the table."""
    return f"{spec.path.rstrip('/')}/_added_columns"


def _fields_at(spark: SparkSession, path: str) -> list[T.StructField]:
    """The merged columns of the files at ``path``; none if it holds no files."""
    if not path_exists(spark, path):
        return []
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema.fields
    except AnalysisException:
        return []


def _stored_schema(spark: SparkSession, spec: TableSpec) -> T.StructType:
    """The schema to register: the contract's columns first, then columns the
    table holds beyond it (kept by an earlier evolution), partitions last.
    Structs have the fields that files hold and those of the contract."""
    data = {f.name: f for f in spec.schema.fields if f.name not in spec.partition_cols}
    held: dict[str, T.DataType] = {}
    for f in _fields_at(spark, spec.path) + _fields_at(spark, _added_columns_path(spec)):
        if f.name not in spec.partition_cols:
            held[f.name] = merged_type(held[f.name], f.dataType, f.name) if f.name in held else f.dataType
    for name, dtype in held.items():
        if name not in data:
            data[name] = T.StructField(name, dtype, True)
        elif _is_nested(dtype):
            data[name] = T.StructField(name, merged_type(dtype, data[name].dataType, name), data[name].nullable)
    return T.StructType([*data.values(), *[spec.schema[c] for c in spec.partition_cols]])


def _is_nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StructType, T.ArrayType, T.MapType))


def _type_ddl(dtype: T.DataType) -> str:
    """A type in SQL, with the names of struct fields quoted."""
    if isinstance(dtype, T.StructType):
        return f"struct<{', '.join(f'{quote_ident(f.name)}: {_type_ddl(f.dataType)}' for f in dtype.fields)}>"
    if isinstance(dtype, T.ArrayType):
        return f"array<{_type_ddl(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"map<{_type_ddl(dtype.keyType)}, {_type_ddl(dtype.valueType)}>"
    return dtype.simpleString()


def _column_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote_ident(f.name)} {_type_ddl(f.dataType)}" for f in schema.fields)


def register_table(spark: SparkSession, spec: TableSpec, discover: bool = True) -> TableSpec:
    """Create the database and the partitioned external table if they are absent.

    Registering twice changes nothing.  Existing files at the path become
    visible by name; with ``discover`` their merged schema is read first so
    that columns added by an earlier evolution are kept (pass ``False`` for
    files just written under ``spec.schema``).  An existing table at another
    location or with other partition columns is an error rather than being
    silently accepted.  Returns the spec with the schema the table really has.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(spec.database)}")
    if _exists(spark, spec):
        desc = spark.sql(f"DESCRIBE TABLE EXTENDED {spec.qualified}").collect()
        info = {r["col_name"]: r["data_type"] for r in desc}
        location = info.get("Location", "")
        if _normalise(location) != _normalise(spec.path):
            raise ValueError(f"table {spec.database}.{spec.name} is stored at {location}, not {spec.path}")
        parts = tuple(c.name for c in spark.catalog.listColumns(spec.qualified) if c.isPartition)
        if parts != tuple(spec.partition_cols):
            raise ValueError(f"table {spec.database}.{spec.name} is partitioned by {parts}, not {spec.partition_cols}")
        return spec.with_schema(spark.table(spec.qualified).schema)
    schema = _stored_schema(spark, spec) if discover else spec.schema
    partitioned = f"PARTITIONED BY ({', '.join(quote_ident(c) for c in spec.partition_cols)})" if spec.partition_cols else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {spec.qualified} ({_column_ddl(schema)}) USING parquet "
        f"{partitioned} LOCATION {quote_literal(spec.path)}"
    )
    if spec.partition_cols and path_exists(spark, spec.path):
        spark.catalog.recoverPartitions(f"{spec.database}.{spec.name}")
    return spec.with_schema(schema)


def _clustered(df: DataFrame, spec: TableSpec, small: bool = False) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    Without it every task writes one file per partition value it holds.  The
    rebalance hint lets adaptive execution split a large partition value
    across tasks and merge small ones, so file sizes stay even.  With
    ``small`` partitions the time goes into creating files, not into rows:
    all cores share them then, where merging would leave them to one task.
    """
    if not spec.partition_cols:
        return df
    # An empty text partition value would be stored as null and read back as
    # null, so it fails the write instead of changing silently.
    for c in spec.partition_cols:
        if isinstance(df.schema[c].dataType, T.StringType):
            df = df.withColumn(c, F.when(F.col(c) == "", F.raise_error(
                F.lit(f"empty text in partition column {c} cannot be stored"))).otherwise(F.col(c)))
    if small:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *spec.partition_cols)
    return df.hint("rebalance", *spec.partition_cols)


def add_partitions(spark: SparkSession, spec: TableSpec, partitions: Iterable[Sequence[str | None]]) -> None:
    """Make partitions visible by name, given their values as text; known ones stay as they are.

    Nothing else of the table is listed, so this takes as long for a large table as for a small one.
    """
    specs = ["PARTITION (" + ", ".join(f"{quote_ident(c)} = {'NULL' if v is None else quote_literal(v)}"
                                       for c, v in zip(spec.partition_cols, values)) + ")" for values in partitions]
    for at in range(0, len(specs), 500):
        spark.sql(f"ALTER TABLE {spec.qualified} ADD IF NOT EXISTS {' '.join(specs[at:at + 500])}")
    spark.catalog.refreshTable(f"{spec.database}.{spec.name}")


def _write(spark: SparkSession, df: DataFrame, spec: TableSpec, mode: str, small: bool = False) -> None:
    """Hold ``df`` to the contract, write it by path and publish the partitions that it has rows for."""
    rows, touched = _clustered(enforce_schema(df, spec.schema), spec, small), None
    registered = _exists(spark, spec)
    if registered and spec.partition_cols:
        touched = Observation()
        values = F.array(*[F.col(c).cast("string") for c in spec.partition_cols])
        # Behind the shuffle: an empty one drops what comes before it, with what was observed there.
        rows = rows.observe(touched, F.collect_set(values).alias("partitions"))
    (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        .partitionBy(*spec.partition_cols).parquet(spec.path))
    if touched:
        add_partitions(spark, spec, touched.get["partitions"])
    elif registered:
        spark.catalog.refreshTable(f"{spec.database}.{spec.name}")


def overwrite_partitions(spark: SparkSession, df: DataFrame, spec: TableSpec, small: bool = False) -> None:
    """Replace the partitions present in ``df`` and keep every other partition.

    This is partition replacement, not an upsert: rerunning the same batch
    gives the same rows and an empty batch changes nothing.  The batch is
    held to the table's contract first, so a wrong type fails before any job
    runs and a null in a required column fails the write, leaving the old
    partitions intact.  New partitions are then made visible by name.  Pass
    ``small`` for many partitions of few rows each, to write them side by side.
    """
    _write(spark, df, spec, "overwrite", small)


def append_rows(spark: SparkSession, df: DataFrame, spec: TableSpec) -> None:
    """Append rows to a partitioned table, never rewriting what it holds."""
    _write(spark, df, spec, "append")


def evolve_schema(spark: SparkSession, df: DataFrame, spec: TableSpec) -> TableSpec:
    """Write a batch under a contract version that may add nullable columns or struct fields.

    Before anything is written: a column or nested field whose type changed
    is rejected, and what the new contract adds is added to the table,
    nullable, so older partitions read it as null.  Columns and fields
    dropped from the contract stay in the table; the batch has nulls there.
    Then the batch's partitions are replaced.  Additions are recorded beside
    the data, so a new session that registers the table over the same path
    sees them again, also when the batch was empty.
    """
    current = register_table(spark, spec)
    stored = {f.name: f for f in current.schema.fields}
    merged = T.StructType([
        T.StructField(f.name, merged_type(stored[f.name].dataType, f.dataType, f.name), f.nullable)
        if f.name in stored else f for f in spec.schema.fields])
    added = [f for f in merged.fields if f.name not in stored]
    if any(not f.nullable for f in added):
        raise SchemaMismatch("a column added to a stored table must be nullable")
    grown = [f for f in merged.fields
             if f.name in stored and f.dataType.simpleString() != stored[f.name].dataType.simpleString()]
    batch = project_to_schema(df, spec.schema)
    check_types(batch.schema, spec.schema)
    if added or grown:
        (spark.createDataFrame([], T.StructType([T.StructField(f.name, f.dataType, True) for f in added + grown]))
            .write.mode("append").parquet(_added_columns_path(spec)))
    if grown:
        types = {f.name: f.dataType for f in grown}
        _register_again(spark, current.with_schema(T.StructType([
            T.StructField(f.name, types.get(f.name, f.dataType), f.nullable) for f in current.schema.fields])))
    if added:
        spark.sql(f"ALTER TABLE {current.qualified} ADD COLUMNS ({_column_ddl(T.StructType(added))})")
    batch = batch.select(*[
        widened(F.col(quote_ident(f.name)), batch.schema[f.name].dataType, f.dataType).alias(f.name)
        if _is_nested(f.dataType) else quote_ident(f.name) for f in merged.fields])
    overwrite_partitions(spark, batch, spec.with_schema(merged))
    return spec.with_schema(spark.table(current.qualified).schema)


def stage(df: DataFrame) -> DataFrame:
    """Compute a batch in full and keep it in the shared checkpoint folder.

    Used when a batch is read from the table it will replace: the data is
    read completely before anything is removed, and the lineage is cut so a
    lost executor recomputes from the staged copy, not from deleted files.
    """
    return df.checkpoint(eager=True)


def replace_table(spark: SparkSession, df: DataFrame, spec: TableSpec, new_path: str) -> TableSpec:
    """Discard a table's data, schema and partitioning and reload it from a batch.

    The batch is held to the new contract and written once, to ``new_path``,
    and registered there under a passing name.  Only then does it take the
    table's name.  A batch that fails at any point (a wrong type, a null in a
    required column, an empty partition text, a read error) leaves the old
    table intact, also when the batch is read from that same table.  The old
    files stay where they were.  Returns the spec at its new path.
    """
    if path_exists(spark, new_path):
        raise ValueError(f"{new_path} exists; a replacement needs a folder of its own")
    _clustered(enforce_schema(df, spec.schema), spec).write.partitionBy(*spec.partition_cols).parquet(new_path)
    moved = replace(spec, path=new_path)
    _register_again(spark, moved, discover=False)
    return moved


def _register_again(spark: SparkSession, spec: TableSpec, discover: bool = True) -> None:
    """Let a table's name stand for ``spec``'s path and schema; files and their folders stay as they are.

    The new entry is made in full under a passing name first, so that a
    failure leaves the old one in place.
    """
    fresh = register_table(spark, replace(spec, name=f"{spec.name}_{uuid.uuid4().hex[:8]}"), discover)
    old = replace(spec, name=f"{spec.name}_{uuid.uuid4().hex[:8]}")
    replaced = _exists(spark, spec)
    if replaced:
        spark.sql(f"ALTER TABLE {spec.qualified} RENAME TO {old.qualified}")
    try:
        spark.sql(f"ALTER TABLE {fresh.qualified} RENAME TO {spec.qualified}")
    except Exception:
        if replaced:
            spark.sql(f"ALTER TABLE {old.qualified} RENAME TO {spec.qualified}")
        raise
    if replaced:
        spark.sql(f"DROP TABLE {old.qualified}")


def read_by_name(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.table(spec.qualified)


def read_declared_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read a table's files by path under its declared schema, never inferring it."""
    return spark.read.schema(spec.schema).parquet(spec.path).select(*spec.schema.fieldNames())


def read_by_path(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read a table's files directly, merging the schemas of all its files."""
    df = spark.read.option("mergeSchema", "true").parquet(spec.path)
    names = [f.name for f in spec.schema.fields]
    extra = [c for c in df.columns if c not in names]
    return df.select(*names, *extra)
