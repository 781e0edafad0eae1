"""Reading tables: the delivered Parquet tables, declared contracts and stored targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The input contract of raw transaction lines: five nullable text columns,
# never typed at the source, partitioned by the sale-day text.
TXN_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ("sku", "store", "sales", "units", "date")]
)
TXN_PARTITIONS = ("date",)

# The output contract of the snapshot table: a nullable measure, a required
# label and the required partition date.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("bar", T.DoubleType(), True),
        T.StructField("foo", T.StringType(), False),
        T.StructField("dt", T.DateType(), False),
    ]
)
SNAPSHOT_PARTITIONS = ("dt",)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  partitions: tuple[str, ...] = ()) -> DataFrame:
    """Read a stored table by path under its declared schema, in declared order.

    The schema is given, never inferred, so a text partition value such as
    ``20230101`` stays text and a path with no files still has columns.
    """
    df = spark.read.schema(schema).option("mergeSchema", "true").parquet(path)
    return df.select(*schema.fieldNames())


def parse_type(name: str) -> T.DataType:
    """Turn a Spark type name from a contract (``int``, ``double``...) into a type."""
    return T._parse_datatype_string(name)
