"""Declared, versioned table contracts.

A contract version is a handful of rows of the ``field_contracts`` table, one
per field.  A single version is schema metadata of bounded size, so turning
it into a ``StructType`` on the driver is the normal way to use it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import parse_type


@dataclass(frozen=True)
class Contract:
    table_name: str
    version: int
    schema: T.StructType
    partitions: tuple[str, ...]

    @property
    def data_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.partitions]


def load_contract(field_contracts: DataFrame, table_name: str, version: int) -> Contract:
    """Load one contract version as a schema in position order."""
    rows = (
        field_contracts.filter((F.col("table_name") == table_name) & (F.col("version") == version))
        .select("position", "field_name", "field_type", "nullable", "is_partition")
        .dropDuplicates(["position"])
        .collect()
    )
    if not rows:
        raise ValueError(f"no contract {table_name!r} version {version}")
    rows = sorted(rows, key=lambda r: r["position"])
    schema = T.StructType(
        [T.StructField(r["field_name"], parse_type(r["field_type"]), bool(r["nullable"])) for r in rows]
    )
    partitions = tuple(r["field_name"] for r in rows if r["is_partition"])
    return Contract(table_name, version, schema, partitions)
