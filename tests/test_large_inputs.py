"""Inputs that are large in one dimension: many rows, one long line, many equal vectors."""

import time

from pyspark.sql import functions as F

from quarry.core import ordered_positions
from quarry.functions import text as T
from quarry.operators import links, ml


def test_positions_of_many_wide_rows(spark):
    rows = spark.range(200_000).select(F.sha1(F.col("id").cast("string")).alias("key"),
                                       F.repeat(F.lit("x"), 300).alias("filler"))
    placed = ordered_positions(rows, ["key"]).cache()
    assert placed.agg(F.count("*"), F.min("position"), F.max("position"),
                      F.count_distinct("position")).first()[:] == (200_000, 1, 200_000, 200_000)
    steps = placed.alias("a").join(placed.alias("b"), F.expr("a.position + 1 = b.position"))
    assert steps.where("a.key >= b.key").count() == 0
    placed.unpersist()


def test_link_line_with_many_targets(spark, scratch_dir):
    lines = spark.range(1).select(F.col("id").alias("line_no"), F.concat(
        F.lit("7: "), F.array_join(F.sequence(F.lit(1), F.lit(100_000)), " ")).alias("value"))
    lines.write.parquet(f"{scratch_dir}/lines")
    row = links.read_link_lists(spark.read.parquet(f"{scratch_dir}/lines")).first()
    assert row.id == 7 and len(row.targets) == 100_000


def test_long_runs_of_separators_take_linear_time(spark):
    df = spark.range(1).select(F.concat(F.lit("a"), F.repeat(F.lit("."), 100_000),
                                        F.lit("b")).alias("value"))
    start = time.time()
    row = df.select(F.size(T.field_tokens(F.col("value"))), T.sentence_tokens(F.col("value"))).first()
    assert row[0] == 100_001 and row[1] == ["a", "b"] and time.time() - start < 5


def test_kmeans_with_repeated_vectors(spark):
    rows = [(i, [float(min(i, 4)), 0.0]) for i in range(200)]
    df = spark.createDataFrame(rows, "spec_id bigint, features array<double>")
    for data, expected in ((df, 4), (df.where("spec_id < 3"), 3), (df.where("spec_id > 10"), 1),
                           (df.limit(0), 0)):
        for seed in range(3):
            centers = ml.kmeans_fit(data, seed=seed)
            assigned = ml.kmeans_assign(centers, data)
            assert sorted(r[0] for r in assigned.select("cluster").distinct().collect()) == [
                *range(expected)]
            assert ml.kmeans_clusters(centers, assigned).count() == expected
