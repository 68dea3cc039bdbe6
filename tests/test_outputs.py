"""Files that jobs write, and catalog entries, read back."""

from __future__ import annotations

from quarry.operators import catalog
from quarry.plans import graph_jobs, ml_jobs, warehouse_jobs
from quarry.sources import sinks
from tests.conftest import data_root


def test_key_values_survive_a_round_trip(spark, scratch_dir):
    rows = [("word", "3"), ("", "1"), ("two words", ""), ("é", "7")]
    sinks.write_key_values(spark.createDataFrame(rows, "key string, value string"),
                           f"{scratch_dir}/out", "key", "value")
    found = sinks.read_key_values(spark, f"{scratch_dir}/out").collect()
    assert sorted(map(tuple, found)) == sorted(rows)


def test_written_model_results_equal_the_queries(spark, scratch_dir):
    data = f"{data_root()}/sf0.001"
    ml_jobs.run_kmeans_car_clusters(spark, data, f"{scratch_dir}/cars")
    lines = {r.value for r in spark.read.text(f"{scratch_dir}/cars").collect()}
    assert lines == {f"{r.cluster}\t{','.join(r.names)}"
                     for r in ml_jobs.kmeans_car_clusters(spark, data).collect()}
    ml_jobs.run_random_forest_scoring(spark, data, f"{scratch_dir}/scores")
    lines = sorted(r.value for r in spark.read.text(f"{scratch_dir}/scores").collect())
    assert lines == sorted(f"({r.prediction},[{','.join(map(str, r.features))}])"
                           for r in ml_jobs.random_forest_scoring(spark, data).collect())
    graph_jobs.run_shortest_paths(spark, data, f"{scratch_dir}/paths")
    found = sinks.read_key_values(spark, f"{scratch_dir}/paths").collect()
    assert {tuple(map(int, r)) for r in found} == {
        tuple(r) for r in graph_jobs.shortest_paths(spark, data).collect()}


def test_tables_are_listed_until_they_are_dropped(spark, scratch_dir):
    names = {r.database_name for r in warehouse_jobs.list_databases(
        spark, f"{data_root()}/sf0.001", scratch_dir).collect()}
    assert {"default", warehouse_jobs.DATABASE} <= names
    table = f"{warehouse_jobs.DATABASE}.recharge_details"
    for _ in range(2):  # dropping what is gone already is no error
        catalog.drop_table(spark, table)
        left = {r.table_name for r in catalog.list_catalog(spark, warehouse_jobs.DATABASE).collect()}
        assert left == {"call_detail_records", "customer_details"}
