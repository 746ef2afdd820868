"""JDBC sinks: plain appends, and upserts through a staging table and one merge per batch.

Rows are written by Spark's partition-parallel JDBC writer. An upsert first writes the batch to
a staging table, then runs one MERGE inside the database, so a batch is applied as one statement
and replaying it sets the same values again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to ``table`` (created if missing)."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def _execute(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def upsert(df: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict | None = None,
           key_types: str | None = None) -> None:
    """Insert rows of ``df``, replacing non-key columns of rows whose ``keys`` already exist.

    The target table must exist with the same columns. ``key_types`` is passed as
    ``createTableColumnTypes`` so text keys become comparable VARCHAR columns in the staging table.
    """
    spark = df.sparkSession
    staging = f"{table}_staging"
    writer = df.write.mode("overwrite").option("truncate", "true")
    if key_types:
        writer = writer.option("createTableColumnTypes", key_types)
    writer.jdbc(url, staging, properties=properties or {})
    _execute(spark, url, merge_statement(table, staging, df.columns, keys), properties)


def merge_statement(table: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """One MERGE applying a staged batch: matched keys get the new values, new keys are inserted."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join('s.' + c for c in columns)})")
