"""Wide-column jobs over the ``cell_puts`` write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.core import read_table, scratch_path
from quarry.operators import wide

# Declared tables and their column families.
DECLARED_FAMILIES = {
    "powers": ["personal", "professional"],
    "emp": ["personal", "professional"],
    "iemployee": ["personal", "payroll", "skills", "insurance"],
}


def _puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts").select(*wide.PUT_SCHEMA.fieldNames())


def current_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current cells of all declared tables."""
    families = wide.family_table(spark, DECLARED_FAMILIES)
    return wide.current_cells(wide.accepted_puts(_puts(spark, data_dir), families))


def _store_with_tables(spark: SparkSession, root: str | None, tables: list[str]):
    store = wide.WideStore(spark, root or scratch_path(spark, "wide"))
    for t in tables:
        store.create(t, DECLARED_FAMILIES[t])
    return store


def wide_put(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the declared tables, apply every write, return the current cells."""
    store = _store_with_tables(spark, root, list(DECLARED_FAMILIES))
    store.put(_puts(spark, data_dir))
    return store.cells()


def wide_rejected_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes rejected by validation, with the reason."""
    return wide.rejected_puts(_puts(spark, data_dir), wide.family_table(spark, DECLARED_FAMILIES))


def wide_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the current value of every cell came about, write by write."""
    families = wide.family_table(spark, DECLARED_FAMILIES)
    return wide.cell_history(wide.accepted_puts(_puts(spark, data_dir), families))


def wide_get_rows(spark: SparkSession, data_dir: str, table: str = "powers",
                  row_keys=("row1", "row2", "row10", "row999999999")) -> DataFrame:
    """Current cells of the given rows of one table."""
    return wide.get_rows(current_cells(spark, data_dir), table, list(row_keys))


def wide_get_columns(spark: SparkSession, data_dir: str, table: str = "iemployee",
                     row_keys=("row1", "row2", "row3"),
                     columns=("personal:fname", "payroll:salary", "insurance:life")) -> DataFrame:
    """Named column values of the given rows, one output row per row key."""
    return wide.get_columns(current_cells(spark, data_dir), table, list(row_keys), list(columns))


def wide_scan(spark: SparkSession, data_dir: str, table: str = "emp") -> DataFrame:
    """Numbered full scan of one table in row-key order."""
    return wide.scan(current_cells(spark, data_dir), table)


def wide_scan_columns(spark: SparkSession, data_dir: str, table: str = "powers",
                      columns=("personal:hero", "professional:xp")) -> DataFrame:
    """Scan of one table limited to named columns."""
    return wide.scan_columns(current_cells(spark, data_dir), table, list(columns))


def wide_row_view(spark: SparkSession, data_dir: str, table: str = "iemployee") -> DataFrame:
    """One row per row key with a qualifier-to-value map per family."""
    return wide.row_view(current_cells(spark, data_dir), table, DECLARED_FAMILIES[table])


def wide_list_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the declared tables, write the puts and list the existing tables."""
    store = _store_with_tables(spark, root, list(DECLARED_FAMILIES))
    store.put(_puts(spark, data_dir))
    return store.tables().select("table_name", F.array_sort("families").alias("families"))


def wide_compact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply every write, then remove overwritten values; writes per family before and after."""
    store = _store_with_tables(spark, root, list(DECLARED_FAMILIES))
    store.put(_puts(spark, data_dir))
    return store.compact()


def powers_table_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create powers, write its cells, read a row and a column, scan it, then drop it.

    The full scan is written under the store before the drop and returned from there.
    """
    store = _store_with_tables(spark, root, ["powers"])
    store.put(_puts(spark, data_dir).where(F.col("table_name") == "powers"))
    cells = store.cells()
    wide.get_rows(cells, "powers", ["row1"]).write.mode("overwrite").parquet(
        f"{store.root}/out/row1")
    wide.scan_columns(cells, "powers", ["personal:hero"]).write.mode("overwrite").parquet(
        f"{store.root}/out/hero")
    full = cells.where(F.col("table_name") == "powers").select("row_key", "family",
                                                               "qualifier", "value")
    full.write.mode("overwrite").parquet(f"{store.root}/out/scan")
    store.drop("powers")
    return spark.read.parquet(f"{store.root}/out/scan")
