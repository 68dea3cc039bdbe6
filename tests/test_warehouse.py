"""Warehouse load job reruns, catalog listing and the file-tree ingest."""

from __future__ import annotations

from quarry.plans import warehouse_jobs
from tests.conftest import data_root


def test_load_twice_gives_same_tables(spark, scratch_dir):
    data_dir = f"{data_root()}/sf0.01"
    first = sorted(warehouse_jobs.load_warehouse(spark, data_dir, scratch_dir).collect())
    second = sorted(warehouse_jobs.load_warehouse(spark, data_dir, scratch_dir).collect())
    assert first == second
    names = {r.table_name for r in warehouse_jobs.list_catalog(spark, data_dir, scratch_dir)
             .collect()}
    assert names == {"call_detail_records", "recharge_details", "customer_details"}


def test_ingest_tree_writes_tables_named_after_headers(spark, scratch_dir):
    data_dir = f"{data_root()}/odd"
    folders = warehouse_jobs.run_ingest_tree(spark, data_dir, f"{scratch_dir}/tree")
    assert folders
    rows = warehouse_jobs.ingest_tree(spark, data_dir)
    for folder in folders:
        table = spark.read.parquet(f"{scratch_dir}/tree/{folder}")
        assert {"path", "line_no"} <= set(table.columns)
        assert table.count() == rows.where(rows.folder == folder).count()
