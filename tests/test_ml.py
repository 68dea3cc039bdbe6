"""Properties of the fitted learning models on the car and health tables."""

from __future__ import annotations

import math
from collections import Counter

from quarry.operators import ml
from quarry.plans import ml_jobs
from tests.conftest import data_root


def test_kmeans_properties(spark):
    data_dir = f"{data_root()}/sf0.01"
    fit = {r.cluster: (r.center, r.size) for r in ml_jobs.kmeans_fit(spark, data_dir).collect()}
    cars = {r.spec_id: r.features for r in
            spark.read.parquet(f"{data_dir}/car_specs.parquet").collect()}
    assigned = {r.spec_id: r.cluster for r in ml_jobs.kmeans_assign(spark, data_dir).collect()}
    assert sorted(fit) == list(range(min(4, len({tuple(v) for v in cars.values()}))))
    assert all(size > 0 for _, size in fit.values())
    assert sum(size for _, size in fit.values()) == len(cars)
    for sid, feats in cars.items():
        d = [math.dist(feats, fit[c][0]) for c in sorted(fit)]
        assert d[assigned[sid]] <= min(d) + 1e-9
    for c, (center, _) in fit.items():
        members = [cars[s] for s, k in assigned.items() if k == c]
        mean = [sum(col) / len(members) for col in zip(*members)]
        assert all(abs(a - b) <= 1e-3 * max(1.0, abs(b)) for a, b in zip(center, mean))


def test_kmeans_rerun_is_repeatable(spark):
    data_dir = f"{data_root()}/sf0.01"
    first = sorted(ml_jobs.kmeans_car_clusters(spark, data_dir).collect())
    assert sorted(ml_jobs.kmeans_car_clusters(spark, data_dir).collect()) == first


def test_forest_shape_and_repeated_features(spark):
    data_dir = f"{data_root()}/sf0.01"
    trees = ml_jobs.random_forest_fit(spark, data_dir).collect()
    assert len(trees) == 3 and all(t.depth <= 5 for t in trees)
    scored = ml_jobs.random_forest_predict(spark, data_dir).collect()
    by_features = {}
    for r in scored:
        by_features.setdefault(tuple(r.features), set()).add(r.prediction)
    assert all(len(p) == 1 for p in by_features.values())
    assert {r.prediction for r in scored} <= {0.0, 1.0}


def test_models_are_compared_on_unseen_records(spark):
    data = f"{data_root()}/sf0.01"
    used = spark.read.parquet(f"{data}/health_records.parquet").where("split = 'train'").collect()
    found = {(r.fold, r.label): r for r in ml_jobs.health_model_comparison(spark, data).collect()}
    assert {k: r.records for k, r in found.items()} == Counter(
        (r.record_id % 5, r.label) for r in used if r.label in (0, 1))
    for fold in range(5):  # naive Bayes again, by its formula
        theta = {}
        for label in (0, 1):
            rows = [r.features for r in used if r.label == label and r.record_id % 5 != fold]
            sums = [sum(c) + 1 for c in zip(*rows)]
            theta[label] = math.log(len(rows) + 1), [math.log(s / sum(sums)) for s in sums]
        def score(r, label):
            return theta[label][0] + sum(x * t for x, t in zip(r.features, theta[label][1]))
        for label in (0, 1):
            right = sum((score(r, 1) > score(r, 0)) == label for r in used
                        if r.label == label and r.record_id % 5 == fold)
            assert found[fold, label].naive_bayes_correct == right
            assert 0 <= found[fold, label].random_forest_correct <= found[fold, label].records


def test_comparison_without_other_folds(spark):
    rows = spark.createDataFrame([(5, [1.0], 1.0), (10, [2.0], 0.0)],
                                 "record_id long, features array<double>, label double")
    found = ml.cross_validated(rows, {"naive_bayes": ml.naive_bayes_fit})
    assert {tuple(r) for r in found.collect()} == {(0, 1.0, 1, 0), (0, 0.0, 1, 0)}
    assert ml.cross_validated(rows.limit(0), {"naive_bayes": ml.naive_bayes_fit}).count() == 0
