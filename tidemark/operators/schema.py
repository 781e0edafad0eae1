"""Holding batches to a declared schema: projection, type checks and null guards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_INTEGRAL_RANK = {T.ByteType: 0, T.ShortType: 1, T.IntegerType: 2, T.LongType: 3}


class SchemaMismatch(ValueError):
    """A batch cannot be held to a contract; raised before any job runs."""


def type_compatible(actual: T.DataType, declared: T.DataType) -> bool:
    """True when ``actual`` may be stored as ``declared``.

    Allowed: equal types, widening within a family (a smaller integer to a
    larger one, float to double) and any atomic type into a string column.
    """
    if actual == declared:
        return True
    if isinstance(actual, (T.ArrayType, T.MapType, T.StructType)):
        # Nested types match on shape; the nullability of elements may widen.
        return actual.simpleString() == declared.simpleString()
    if isinstance(actual, _INTEGRAL) and isinstance(declared, _INTEGRAL):
        return _INTEGRAL_RANK[type(actual)] <= _INTEGRAL_RANK[type(declared)]
    if isinstance(actual, T.FloatType) and isinstance(declared, T.DoubleType):
        return True
    if isinstance(declared, T.StringType) and isinstance(actual, T.AtomicType):
        return True
    return False


def merged_type(stored: T.DataType, declared: T.DataType, path: str) -> T.DataType:
    """The type that holds both: struct fields of either side, at any depth.

    The stored fields keep their order and the declared ones that are new
    follow them.  Rows stored earlier read a new field as null, so it must be
    nullable.  Any other difference is an error that names the field's path.
    """
    if isinstance(stored, T.StructType) and isinstance(declared, T.StructType):
        new = {f.name: f for f in declared.fields}
        fields = [T.StructField(f.name, merged_type(f.dataType, new.pop(f.name).dataType, f"{path}.{f.name}")
                                if f.name in new else f.dataType, True) for f in stored.fields]
        required = [f"{path}.{f.name}" for f in new.values() if not f.nullable]
        if required:
            raise SchemaMismatch(f"fields added to a stored table must be nullable: {required}")
        return T.StructType(fields + list(new.values()))
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return T.ArrayType(merged_type(stored.elementType, declared.elementType, f"{path}.element"), True)
    if isinstance(stored, T.MapType) and isinstance(declared, T.MapType):
        return T.MapType(merged_type(stored.keyType, declared.keyType, f"{path}.key"),
                         merged_type(stored.valueType, declared.valueType, f"{path}.value"), True)
    if stored != declared:
        raise SchemaMismatch(f"column {path} is {stored.simpleString()} in the table, "
                             f"{declared.simpleString()} in the contract")
    return stored


def widened(value: Column, actual: T.DataType, wide: T.DataType) -> Column:
    """``value`` under a type that :func:`merged_type` gave: absent fields are null, null structs stay null."""
    if actual.simpleString() == wide.simpleString():
        return value
    if isinstance(wide, T.StructType):
        have = {f.name: f.dataType for f in actual.fields}
        fields = [widened(value.getField(f.name), have[f.name], f.dataType) if f.name in have
                  else F.lit(None).cast(f.dataType) for f in wide.fields]
        return F.when(value.isNotNull(), F.struct(*[c.alias(f.name) for c, f in zip(fields, wide.fields)]))
    if isinstance(wide, T.ArrayType):
        return F.transform(value, lambda x: widened(x, actual.elementType, wide.elementType))
    if isinstance(wide, T.MapType):
        return F.map_from_entries(F.transform(F.map_entries(value), lambda e: F.struct(
            widened(e["key"], actual.keyType, wide.keyType), widened(e["value"], actual.valueType, wide.valueType))))
    return value.cast(wide)


def project_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns in the schema's order; extras are dropped.

    A missing column is an error even when the field is nullable.  Types and
    values are left as they are.
    """
    have = set(df.columns)
    missing = [name for name in schema.fieldNames() if name not in have]
    if missing:
        raise SchemaMismatch(f"batch lacks declared columns {missing}")
    return df.select(*schema.fieldNames())


def check_types(batch_schema: T.StructType, schema: T.StructType) -> None:
    """Reject, on the driver, a batch whose column types the contract cannot hold."""
    have = {f.name: f.dataType for f in batch_schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"{field.name}: missing")
        elif not type_compatible(have[field.name], field.dataType):
            problems.append(
                f"{field.name}: {have[field.name].simpleString()} is not {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("batch does not match contract: " + "; ".join(problems))


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Hold a batch to a contract.

    Types are checked now, on the driver, before any job starts.  Nulls in
    required fields are checked while the result is computed: the returned
    plan fails on the first such row.  Apply it directly before the write,
    so that the guard is never pruned away and a failing batch writes nothing.
    """
    projected = project_to_schema(df, schema)
    check_types(projected.schema, schema)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if projected.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        if not field.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null value in required column {field.name}"))).otherwise(c)
        cols.append(c.alias(field.name))
    return projected.select(*cols)


def typed_rows(spark: SparkSession, rows: DataFrame | Iterable[tuple], schema: T.StructType) -> DataFrame:
    """Build a typed batch from plain rows under a declared schema.

    ``rows`` is either a few literal tuples or a pandas frame (checked on the
    driver by Spark's own schema verification; missing values are nulls) or a
    DataFrame.  Columns are taken by position as the tuple fields; those of a
    DataFrame are checked and null-guarded on the executors.
    """
    if hasattr(rows, "itertuples"):
        rows = rows.astype(object).where(rows.notna(), None).itertuples(index=False, name=None)
    if isinstance(rows, DataFrame):
        if len(rows.columns) != len(schema.fields):
            raise SchemaMismatch(
                f"rows have {len(rows.columns)} fields, schema declares {len(schema.fields)}"
            )
        renamed = rows.toDF(*schema.fieldNames())
        return enforce_schema(renamed, schema)
    return spark.createDataFrame(list(rows), schema, verifySchema=True)
