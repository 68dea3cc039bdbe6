"""Clustering and classification with ``pyspark.ml``.

Features travel as ``array<double>`` and become ML vectors only at the estimator
boundary.  Fits are repeatable: callers pass an ordering key, the rows are range-sorted
by it before ``fit``, and every estimator parameter is passed explicitly (the
``pyspark.ml`` defaults differ from the job definitions).
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import Any

from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.core import stored

VECTOR = "__features_vec"
#: Starts that k-means tries when clusters end up empty.
STARTS = 20


def _with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn(VECTOR, array_to_vector(F.col(features)))


def _ordered(df: DataFrame, order_by: str | None) -> DataFrame:
    return df.orderBy(order_by) if order_by else df


# ------------------------------------------------------------------ k-means


def kmeans_fit(df: DataFrame, k: int = 4, max_iter: int = 100, seed: int = 0,
               features: str = "features") -> list[list[float]]:
    """Centres of k-means from ``k`` random vectors, unscaled Euclidean features.

    Equal vectors are fitted once, weighted by their number, so the start vectors differ and
    ``min(k, distinct vectors)`` clusters result.  If a cluster loses all its vectors on the way,
    the fit starts again from the next seed, ``STARTS`` times at most; the fit with the most
    clusters counts.  An empty table has no centres.
    """
    distinct = (df.groupBy(F.col(features)).agg(F.count(F.lit(1)).cast("double").alias("weight"))
                .orderBy(features))
    vectors = stored(_with_vector(distinct, features).select(VECTOR, features, "weight"), "vectors")
    number = vectors.count()
    if number < 2:
        return [list(r[features]) for r in vectors.collect()]
    best: list[list[float]] = []
    for start in range(seed, seed + STARTS):
        km = KMeans(k=min(k, number), maxIter=max_iter, seed=start, initMode="random",
                    featuresCol=VECTOR, predictionCol="cluster", distanceMeasure="euclidean",
                    weightCol="weight")
        model = km.fit(vectors)
        used = [c.tolist() for c, size in zip(model.clusterCenters(), model.summary.clusterSizes)
                if size]
        best = max(best, used, key=len)
        if len(best) == min(k, number):
            break
    return best


def kmeans_assign(centers: list[list[float]], df: DataFrame,
                  features: str = "features") -> DataFrame:
    """``df`` with the ``cluster`` of its nearest centre (ties to the lower number)."""
    def distance(center: list[float]) -> Column:
        apart = F.zip_with(features, F.array(*[F.lit(float(x)) for x in center]),
                           lambda a, b: (a - b) * (a - b))
        return F.aggregate(apart, F.lit(0.0), lambda total, x: total + x)

    distances = F.array(*[distance(c) for c in centers])
    nearest = F.transform(F.array(distances), lambda d: F.array_position(d, F.array_min(d)) - 1)[0]
    return df.withColumn("cluster", nearest.cast("int") if centers else F.lit(None).cast("int"))


def kmeans_clusters(centers: list[list[float]], assigned: DataFrame) -> DataFrame:
    """``(cluster, center, size)`` of fitted centres and their assignment."""
    center_df = assigned.sparkSession.createDataFrame(
        list(enumerate(centers)), "cluster int, center array<double>")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return center_df.join(sizes, "cluster").select("cluster", "center", "size")


def cluster_members(assigned: DataFrame, name: str = "name") -> DataFrame:
    """``(cluster, names, size)``: every member name of each cluster, sorted by bytes.

    This report holds a whole cluster in one row by definition; the per-row
    assignment is the output that scales with the data.
    """
    return assigned.groupBy("cluster").agg(
        F.array_sort(F.collect_list(name)).alias("names"), F.count(F.lit(1)).alias("size"))


# ------------------------------------------------------------------ naive Bayes


def naive_bayes_fit(df: DataFrame, smoothing: float = 1.0, label: str = "label",
                    features: str = "features"):
    """Multinomial naive Bayes with additive smoothing; it only adds up, in any order."""
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol=VECTOR,
                    labelCol=label, predictionCol="prediction")
    return nb.fit(_with_vector(df, features))


def naive_bayes_parameters(model, spark) -> DataFrame:
    """``(label, feature_index, log_prior, log_theta)`` of a fitted model."""
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = [(float(c), j, float(pi[c]), float(theta[c][j]))
            for c in range(len(pi)) for j in range(theta.shape[1])]
    return spark.createDataFrame(rows, "label double, feature_index int, log_prior double, "
                                       "log_theta double")


def predict(model, df: DataFrame, features: str = "features") -> DataFrame:
    """``df`` with the model's ``prediction`` column (ML helper columns dropped)."""
    out = model.transform(_with_vector(df, features))
    extra = [c for c in ("rawPrediction", "probability", VECTOR) if c in out.columns]
    return out.drop(*extra)


def accuracy(scored: DataFrame, label: str = "label") -> DataFrame:
    """``(rows, accuracy)``: share of rows whose prediction equals the label."""
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy"))


# ------------------------------------------------------------------ random forest


def random_forest_fit(df: DataFrame, num_trees: int = 3, max_depth: int = 5, max_bins: int = 32,
                      seed: int = 12345, label: str = "label", order_by: str | None = None,
                      features: str = "features"):
    """Two-class random forest: Gini impurity, square-root feature subsets per split."""
    rf = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
                                seed=seed, impurity="gini", featureSubsetStrategy="sqrt",
                                featuresCol=VECTOR, labelCol=label, predictionCol="prediction")
    return rf.fit(_with_vector(_ordered(df, order_by), features))


def forest_summary(model, spark) -> DataFrame:
    """``(tree, depth, num_nodes, weight)`` for each tree of a fitted forest."""
    rows = [(i, int(t.depth), int(t.numNodes), float(w))
            for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))]
    return spark.createDataFrame(rows, "tree int, depth int, num_nodes int, weight double")


def format_prediction_lines(scored: DataFrame, features: str = "features") -> DataFrame:
    """``(prediction,[f1,f2,...])`` text lines, one per scored row."""
    feats = F.array_join(F.transform(features, lambda x: x.cast("string")), ",")
    return scored.select(F.format_string("(%s,[%s])", F.col("prediction").cast("string"),
                                         feats).alias("value"))


# ------------------------------------------------------------------ comparison


def cross_validated(df: DataFrame, fits: dict[str, Callable[[DataFrame], Any]], folds: int = 5,
                    key: str = "record_id", label: str = "label",
                    features: str = "features") -> DataFrame:
    """``fold, label, records`` and ``<name>_correct`` per model: right predictions on unseen rows.

    A row's fold is the remainder of its ``key``.  Each of the ``fits`` learns from the other folds
    and predicts this one.  Where the other folds have no rows, nothing is predicted right.
    """
    rows = df.withColumn("fold", F.pmod(F.col(key), F.lit(folds)).cast("int"))
    present = sorted(r[0] for r in rows.select("fold").distinct().collect())
    right = [F.count_if(F.col(name)).alias(f"{name}_correct") for name in fits]
    parts = []
    for fold in present:
        scored = rows.where(F.col("fold") == fold)
        for name, fit in fits.items():
            if len(present) == 1:
                scored = scored.withColumn(name, F.lit(False))
                continue
            scored = predict(fit(rows.where(F.col("fold") != fold)), scored, features)
            scored = scored.withColumn(name, F.col("prediction") == F.col(label)).drop("prediction")
        parts.append(scored.groupBy("fold", label).agg(F.count(F.lit(1)).alias("records"), *right))
    if not parts:
        return rows.groupBy("fold", label).agg(F.count(F.lit(1)).alias("records"), *[
            F.lit(0).cast("bigint").alias(f"{name}_correct") for name in fits])
    return functools.reduce(DataFrame.unionByName, parts)
