"""Merging the many small files that frequent appends leave in a partitioned table.

Only partitions with more files than their rows need are touched.  Their rows
are first written in full to a folder of their own inside the table, which
Spark skips when it reads the table.  Then each partition's old folder is
moved aside and the merged one takes its place.  If that stops halfway, the
next call puts the merged files in place, so no row is lost.

Old files are kept in ``_compactions/<id>/replaced`` under the table's path
until whoever runs the table removes them.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.tables import TableSpec, register_table
from tidemark.storage import path_exists

ROWS_PER_FILE = 1_000_000
FOLDER = "_compactions"


def partition_files(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Each stored partition with its ``rows`` and data ``files``; reads no column of the data."""
    per_file = (spark.read.schema(spec.schema).parquet(spec.path)
                .groupBy(*spec.partition_cols, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows")))
    return per_file.groupBy(*spec.partition_cols).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.min("file").alias("_file"))


def _files_of(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, making the folders above its new place."""
    hadoop_path, fs = _files_of(spark, source)
    fs.mkdirs(hadoop_path(target).getParent())
    if not fs.rename(hadoop_path(source), hadoop_path(target)):
        raise OSError(f"cannot move {source} to {target}")


def _folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """The folders ``depth`` levels below ``path``, relative to it."""
    found = [""]
    for _ in range(depth):
        below = []
        for folder in found:
            hadoop_path, fs = _files_of(spark, f"{path}/{folder}")
            if fs.exists(hadoop_path(f"{path}/{folder}")):
                below += [f"{folder}/{entry.getPath().getName()}".lstrip("/")
                          for entry in fs.listStatus(hadoop_path(f"{path}/{folder}")) if entry.isDirectory()]
        found = below
    return found


def _finish_interrupted(spark: SparkSession, spec: TableSpec) -> None:
    """Put merged files in place whose partition was moved aside by a call that then stopped.

    The partition may have gained files since; those stay.
    """
    root = f"{spec.path.rstrip('/')}/{FOLDER}"
    for run in _folders(spark, root, 1):
        for folder in _folders(spark, f"{root}/{run}/merged", len(spec.partition_cols)):
            if path_exists(spark, f"{root}/{run}/replaced/{folder}"):
                hadoop_path, fs = _files_of(spark, root)
                for entry in fs.listStatus(hadoop_path(f"{root}/{run}/merged/{folder}")):
                    name = entry.getPath().getName()
                    _move(spark, f"{root}/{run}/merged/{folder}/{name}", f"{spec.path.rstrip('/')}/{folder}/{name}")


def compact_partitions(spark: SparkSession, spec: TableSpec, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge the files of each partition until it has at most one per started ``rows_per_file`` rows.

    Rows keep all their values; partitions that are compact already keep
    their files, so a second call changes nothing.
    """
    spec = register_table(spark, spec)
    path = spec.path.rstrip("/")
    _finish_interrupted(spark, spec)
    needed = F.ceil(F.col("rows") / rows_per_file)
    # One short row per partition to merge: as many as there are folders to move.
    scattered = (partition_files(spark, spec).filter(F.col("files") > needed)
                 .select(F.regexp_replace("_file", "/[^/]*$", "").alias("folder"), needed.alias("parts"))).collect()
    if not scattered:
        return
    sizes = spark.createDataFrame([(r["folder"], r["parts"]) for r in scattered], "_folder string, _parts bigint")
    rows = (spark.read.schema(spec.schema).option("basePath", path).parquet(
                *[unquote(r["folder"]) for r in scattered])  # file paths of rows are URLs
            .select("*", F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("_folder"),
                    F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))
            .join(F.broadcast(sizes), "_folder")
            .withColumn("_part", F.pmod("_row", "_parts")))
    own = f"{path}/{FOLDER}/{uuid.uuid4().hex}"
    (rows.repartition("_folder", "_part").select(*spec.schema.fieldNames())
        .write.partitionBy(*spec.partition_cols).parquet(f"{own}/merged"))
    merged = _folders(spark, f"{own}/merged", len(spec.partition_cols))
    if len(merged) != len(scattered):
        raise RuntimeError(f"{len(merged)} partitions were merged, not {len(scattered)}; the table is unchanged")
    for folder in merged:
        _move(spark, f"{path}/{folder}", f"{own}/replaced/{folder}")
        _move(spark, f"{own}/merged/{folder}", f"{path}/{folder}")
    spark.catalog.refreshTable(f"{spec.database}.{spec.name}")
