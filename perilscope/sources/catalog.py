"""Target-table catalog: the columns of the relational load targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perilscope.schemas import LOAD_COLUMNS_SCHEMA
from perilscope.sources.common import conform, read_table, require_columns


def read_load_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read the target catalog once (table, column, ordinal, type, foreign key, nullable)."""
    df = read_table(spark, path)
    require_columns(df, [f.name for f in LOAD_COLUMNS_SCHEMA.fields], "load column catalog")
    return conform(df, LOAD_COLUMNS_SCHEMA)


def read_load_columns_jdbc(spark: SparkSession, url: str, table_names: list[str], properties: dict) -> DataFrame:
    """Build the same catalog from a database's INFORMATION_SCHEMA over JDBC.

    Foreign keys come from the referential constraints; the query runs once
    per load, not once per row.
    """
    names = ", ".join("'" + t.replace("'", "''") + "'" for t in table_names)
    query = f"""
        SELECT LOWER(c.TABLE_NAME) AS table_name, UPPER(c.COLUMN_NAME) AS column_name,
               CAST(c.ORDINAL_POSITION AS INT) AS ordinal, LOWER(c.DATA_TYPE) AS data_type,
               CASE WHEN k.COLUMN_NAME IS NULL THEN FALSE ELSE TRUE END AS is_foreign_key,
               CASE WHEN c.IS_NULLABLE = 'YES' THEN TRUE ELSE FALSE END AS is_nullable
        FROM INFORMATION_SCHEMA.COLUMNS c
        LEFT JOIN (
            SELECT DISTINCT ku.TABLE_NAME, ku.COLUMN_NAME
            FROM INFORMATION_SCHEMA.REFERENTIAL_CONSTRAINTS rc
            JOIN INFORMATION_SCHEMA.KEY_COLUMN_USAGE ku ON rc.CONSTRAINT_NAME = ku.CONSTRAINT_NAME
        ) k ON k.TABLE_NAME = c.TABLE_NAME AND k.COLUMN_NAME = c.COLUMN_NAME
        WHERE LOWER(c.TABLE_NAME) IN ({names})
    """
    return spark.read.jdbc(url, f"({query}) catalog", properties=properties)
