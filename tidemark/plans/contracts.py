"""Jobs over the declared table contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import contracts as K
from tidemark.sources.tables import read_table


def _contracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "field_contracts")


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Field changes between consecutive contract versions."""
    return K.schema_diff(_contracts(spark, folder))


def schema_evolution_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each contract version may replace its predecessor."""
    return K.evolution_check(_contracts(spark, folder))


def contract_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """Column and partition lists of each contract version."""
    return K.contract_ddl(_contracts(spark, folder))


def effective_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The stored schema of each table after its allowed versions were applied."""
    return K.effective_schema(_contracts(spark, folder))


def batch_contract_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """The batch table's columns against every version of the snapshot contract."""
    return K.batch_conformance(read_table(spark, folder, "metric_batches"), _contracts(spark, folder),
                               "daily_snapshot")


# ---- the same results stated in SQL over the delivered tables ---------------

# Fields of consecutive versions side by side, by exact field name.
_FIELD_PAIRS_CTE = """f AS (SELECT DISTINCT table_name, version, position, field_name, field_type, nullable, is_partition
       FROM field_contracts),
v AS (SELECT DISTINCT table_name, version FROM f),
p AS (SELECT a.table_name, a.version AS from_version, b.version AS to_version
      FROM v a JOIN v b ON a.table_name = b.table_name AND b.version = a.version + 1),
o AS (SELECT p.*, f.field_name, f.field_type, f.nullable, f.is_partition
      FROM p JOIN f ON f.table_name = p.table_name AND f.version = p.from_version),
n AS (SELECT p.*, f.field_name, f.field_type, f.nullable, f.is_partition
      FROM p JOIN f ON f.table_name = p.table_name AND f.version = p.to_version),
j AS (SELECT coalesce(o.table_name, n.table_name) AS table_name,
        coalesce(o.from_version, n.from_version) AS from_version, coalesce(o.to_version, n.to_version) AS to_version,
        coalesce(o.field_name, n.field_name) AS field_name, o.field_type AS old_type, n.field_type AS new_type,
        o.nullable AS old_nullable, n.nullable AS new_nullable, o.is_partition AS old_part, n.is_partition AS new_part
      FROM o FULL OUTER JOIN n ON o.table_name = n.table_name AND o.to_version = n.to_version
        AND o.field_name = n.field_name)"""

SCHEMA_DIFF_SQL = f"""WITH {_FIELD_PAIRS_CTE},
c AS (SELECT *, CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
        WHEN old_type <> new_type THEN 'retyped' WHEN old_nullable <> new_nullable THEN 'nullability'
        WHEN old_part <> new_part THEN 'partition' END AS change FROM j)
SELECT table_name, from_version, to_version, field_name, change, old_type, new_type FROM c
WHERE change IS NOT NULL"""

_EVOLUTION_CTE = f"""{_FIELD_PAIRS_CTE},
r AS (SELECT table_name, to_version AS version,
        bool_or(old_type IS NOT NULL AND new_type IS NOT NULL AND old_type <> new_type) AS type_change,
        bool_or(coalesce(old_part, false) <> coalesce(new_part, false)) AS partition_change,
        bool_or(old_type IS NULL AND NOT new_nullable) AS required_added,
        bool_or(new_type IS NULL AND NOT old_nullable) AS required_dropped,
        bool_or(old_type IS NOT NULL AND new_type IS NOT NULL AND old_nullable AND NOT new_nullable) AS tightened
      FROM j GROUP BY table_name, to_version),
chk AS (SELECT table_name, version, CASE WHEN type_change THEN 'type_change'
        WHEN partition_change THEN 'partition_change' WHEN required_added THEN 'required_added'
        WHEN required_dropped THEN 'required_dropped' WHEN tightened THEN 'tightened' END AS reason FROM r)"""

EVOLUTION_CHECK_SQL = f"""WITH {_EVOLUTION_CTE}
SELECT table_name, version, reason IS NULL AS allowed, reason FROM chk"""

CONTRACT_DDL_SQL = """WITH f AS (SELECT DISTINCT table_name, version, position, field_name, field_type, nullable, is_partition
           FROM field_contracts)
SELECT table_name, version,
  string_agg(field_name || ' ' || upper(field_type) || CASE WHEN nullable THEN '' ELSE ' NOT NULL' END, ', '
             ORDER BY position) AS columns,
  coalesce(string_agg(field_name, ', ' ORDER BY position) FILTER (WHERE is_partition), '') AS partitions,
  CAST(count(*) AS INTEGER) AS fields
FROM f GROUP BY table_name, version"""

EFFECTIVE_SCHEMA_SQL = f"""WITH {_EVOLUTION_CTE},
stop AS (SELECT table_name, min(version) AS stop FROM chk WHERE reason IS NOT NULL GROUP BY table_name),
a AS (SELECT f.* FROM f LEFT JOIN stop s ON s.table_name = f.table_name
      WHERE s.stop IS NULL OR f.version < s.stop),
last AS (SELECT table_name, max(version) AS last FROM a GROUP BY table_name)
SELECT a.table_name, a.field_name, arg_max(a.field_type, a.version) AS field_type,
  CAST(min(a.version) AS INTEGER) AS since_version, max(a.version) = max(l.last) AS in_contract
FROM a JOIN last l ON l.table_name = a.table_name GROUP BY a.table_name, a.field_name"""

# Column types of the batch table as Spark names, and null counts per column.
BATCH_CONFORMANCE_SQL = """WITH f AS (SELECT DISTINCT version, position, field_name, field_type, nullable
           FROM field_contracts WHERE table_name = 'daily_snapshot'),
cols AS (SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
           WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint' WHEN 'VARCHAR' THEN 'string'
           WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date'
           ELSE lower(data_type) END AS t
         FROM information_schema.columns WHERE table_name = 'metric_batches'),
nulls AS (UNPIVOT (SELECT count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
                          count(*) FILTER (WHERE foo IS NULL) AS foo, count(*) FILTER (WHERE dt IS NULL) AS dt,
                          count(*) FILTER (WHERE bar IS NULL) AS bar, count(*) FILTER (WHERE src IS NULL) AS src,
                          count(*) FILTER (WHERE weight IS NULL) AS weight FROM metric_batches)
          ON COLUMNS(*) INTO NAME field_name VALUE n),
rank AS (SELECT * FROM (VALUES ('tinyint', 0), ('smallint', 1), ('int', 2), ('bigint', 3)) v(t, r))
SELECT f.version, f.field_name, c.column_name IS NOT NULL AS present,
  coalesce(c.t = f.field_type
           OR (ra.r IS NOT NULL AND rd.r IS NOT NULL AND ra.r <= rd.r)
           OR (c.t = 'float' AND f.field_type = 'double')
           OR (c.column_name IS NOT NULL AND f.field_type = 'string'), false) AS type_ok,
  CASE WHEN c.column_name IS NOT NULL AND NOT f.nullable THEN n.n ELSE 0 END AS null_rows
FROM f LEFT JOIN cols c ON c.column_name = f.field_name
LEFT JOIN rank ra ON ra.t = c.t LEFT JOIN rank rd ON rd.t = f.field_type
LEFT JOIN nulls n ON n.field_name = f.field_name"""
