"""Warehouse jobs: the call, recharge and customer tables, and the landing file tree."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.core import read_table
from quarry.operators import catalog, statements
from quarry.sources import delimited

DATABASE = "xademo"
CALL_COLUMNS = ["phone_number", "phone_type", "in_out", "rec_local", "duration", "rec_date",
                "rec_time", "roaming", "amount", "in_network", "is_promo", "toll_free", "bytes",
                "call_type"]
RECHARGE_COLUMNS = ["phone_number", "rec_date", "channel", "plan", "amount"]
CUSTOMER_COLUMNS = ["phone_number", "plan", "rec_date", "status", "balance", "imei", "region"]
RECHARGE_PREFIX = "warehouse/recharge_details/"
CUSTOMER_PREFIX = "warehouse/customer_details/"
TREE_ROOT = "Website/"


def _landing(spark, data_dir):
    return read_table(spark, data_dir, "landing_lines")


def recharge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharge lines with the declared all-string schema, keyed by path and line."""
    lines = delimited.lines_under(_landing(spark, data_dir), RECHARGE_PREFIX)
    return delimited.read_delimited(lines, RECHARGE_COLUMNS).withColumn(
        "line_no", F.col("line_no").cast("int"))


def customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lines with the declared all-string schema, keyed by path and line."""
    lines = delimited.lines_under(_landing(spark, data_dir), CUSTOMER_PREFIX)
    return delimited.read_delimited(lines, CUSTOMER_COLUMNS).withColumn(
        "line_no", F.col("line_no").cast("int"))


def table_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows that the load job puts into each table, by table name."""
    return {
        "call_detail_records": read_table(spark, data_dir, "call_details").select(*CALL_COLUMNS),
        "recharge_details": recharge_rows(spark, data_dir).select(*RECHARGE_COLUMNS),
        "customer_details": customer_rows(spark, data_dir).select(*CUSTOMER_COLUMNS),
    }


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recharge files under the all-string recharge schema."""
    return recharge_rows(spark, data_dir)


def _warehouse_root(spark: SparkSession, root: str | None) -> str:
    return root or spark.conf.get("spark.sql.warehouse.dir")


def run_load_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> list[str]:
    """Recreate the database, declare the three tables and append their rows.

    Each table gets a fresh location under ``root`` (default: the session's warehouse
    folder), so running the job twice gives the same tables, not doubled ones.
    """
    root = _warehouse_root(spark, root)
    catalog.reset_database(spark, DATABASE)
    tables = table_rows(spark, data_dir)
    for table, rows in tables.items():
        name = f"{DATABASE}.{table}"
        catalog.create_table(spark, name, rows.columns,
                             catalog.fresh_location(root, DATABASE, table))
        catalog.load_table(spark, name, rows)
    return list(tables)


def load_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the load job and report each table's row count."""
    tables = run_load_warehouse(spark, data_dir, root)
    counts = [spark.table(f"{DATABASE}.{t}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def list_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The warehouse database's tables after the load job."""
    run_load_warehouse(spark, data_dir, root)
    return catalog.list_catalog(spark, DATABASE)


def list_databases(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All databases of the catalog after the load job."""
    run_load_warehouse(spark, data_dir, root)
    return catalog.list_databases(spark)


def select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the call detail table."""
    return read_table(spark, data_dir, "call_details").select(*CALL_COLUMNS)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call detail table projected to phone number, date, time and amount."""
    return catalog.select_columns(read_table(spark, data_dir, "call_details"),
                                  ["phone_number", "rec_date", "rec_time", "amount"])


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the call detail table."""
    return catalog.count_rows(read_table(spark, data_dir, "call_details"), "cnt")


def subscriber_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, charges, recharges and account data of every phone number."""
    tables = table_rows(spark, data_dir)
    lines = delimited.lines_under(_landing(spark, data_dir), CUSTOMER_PREFIX)
    customers = delimited.read_delimited(lines, CUSTOMER_COLUMNS, keep=("line_id",))
    return statements.subscriber_statement(tables["call_detail_records"],
                                           tables["recharge_details"], customers)


def call_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and subscribers by day and call type, with subtotals."""
    return statements.usage_report(read_table(spark, data_dir, "call_details"))


def recharge_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each recharge goes: calls and charges up to the next one."""
    tables = table_rows(spark, data_dir)
    return statements.recharge_periods(tables["call_detail_records"], tables["recharge_details"])


def warehouse_column_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What the columns of all loaded tables hold, to see gaps and columns that could get a type."""
    run_load_warehouse(spark, data_dir, root)
    tables = sorted(t.name for t in spark.catalog.listTables(DATABASE) if not t.isTemporary)
    return functools.reduce(DataFrame.unionByName, [
        catalog.column_profile(spark.table(f"{DATABASE}.{t}"), t) for t in tables])


def ingest_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of every tab-separated file under Website/, with folder and path."""
    return delimited.tree_rows(_landing(spark, data_dir), TREE_ROOT)


def run_ingest_tree(spark: SparkSession, data_dir: str, output_dir: str) -> list[str]:
    """Write one Parquet table per folder, columns named after the folder's header.

    The folders are the directories of the tree, a short list; each table keeps the
    source path and line number of every row.
    """
    landing = _landing(spark, data_dir)
    rows = delimited.tree_rows(landing, TREE_ROOT)
    headers = delimited.tree_headers(landing, TREE_ROOT).collect()
    written = []
    for h in headers:
        names = [(n if n else f"column_{i}") for i, n in enumerate(h["header"])]
        names = [n if names.index(n) == i else f"{n}_{i}" for i, n in enumerate(names)]
        cols = [F.get("fields", i).alias(n) for i, n in enumerate(names)]
        (rows.where(F.col("folder") == h["folder"]).select("path", "line_no", *cols)
         .write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{h['folder']}"))
        written.append(h["folder"])
    return written
