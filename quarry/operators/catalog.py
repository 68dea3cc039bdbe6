"""Relational tables in the session catalog: reset, declare, load, list, drop, query.

Tables are Parquet data-source tables with an explicit location.  A load appends to
a table; a database reset drops the catalog entries, and the next declaration points
at a fresh location, so a rerun never sees the rows of an earlier run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def reset_database(spark: SparkSession, name: str) -> None:
    """Drop a database with its tables and create it again."""
    spark.sql(f"DROP DATABASE IF EXISTS {_ident(name)} CASCADE")
    spark.sql(f"CREATE DATABASE {_ident(name)}")


def create_table(spark: SparkSession, name: str, columns: list[str], location: str) -> None:
    """Declare an all-string Parquet table stored at ``location``."""
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    spark.sql(f"CREATE TABLE {_ident(name)} ({cols}) USING parquet LOCATION '{location}'")


def load_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows to a table, matching its columns by position."""
    columns = spark.table(name).columns
    rows.select(*[F.col(c).cast("string") for c in columns]).write.insertInto(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog."""
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")


def list_catalog(spark: SparkSession, database: str) -> DataFrame:
    """``(database_name, table_name)`` for each table of a database."""
    return spark.sql(f"SHOW TABLES IN {_ident(database)}").where(~F.col("isTemporary")).select(
        F.lit(database).alias("database_name"), F.col("tableName").alias("table_name"))


def list_databases(spark: SparkSession) -> DataFrame:
    """Names of all databases."""
    return spark.sql("SHOW DATABASES").select(F.col("namespace").alias("database_name"))


def count_rows(df: DataFrame, alias: str = "cnt") -> DataFrame:
    """A one-row global count."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project named columns."""
    return df.select(*columns)


def fresh_location(root: str, database: str, table: str) -> str:
    """A location no earlier run has used, under ``root``."""
    return f"{root.rstrip('/')}/{database}.db/{table}-{uuid.uuid4().hex[:12]}"


def column_profile(rows: DataFrame, table: str) -> DataFrame:
    """One row per text column: nulls, empty texts, numbers, longest value and distinct values.

    Everything comes from one scan.  The distinct values are estimated (HyperLogLog++ with a relative
    error of 1 %), the other figures are exact.  A number has digits, at most one point and at most a
    minus sign in front.
    """
    number = r"^-?(?=\.?[0-9])[0-9]*\.?[0-9]*\z"
    figures = [F.struct(
        F.lit(name).alias("column_name"), F.lit(at).alias("position"),
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.isnull(name)).alias("nulls"),
        F.count_if(F.col(name) == "").alias("empties"),
        F.count_if(F.col(name).rlike(number)).alias("numbers"),
        F.max(F.char_length(name)).alias("max_length"),
        F.approx_count_distinct(name, 0.01).alias("distinct_values"))
        for at, name in enumerate(rows.columns, 1)]
    return rows.agg(F.array(*figures).alias("columns")).select(
        F.lit(table).alias("table_name"), F.inline("columns"))
