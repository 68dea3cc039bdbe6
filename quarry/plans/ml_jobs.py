"""Learning jobs over ``car_specs`` and ``health_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.core import read_table
from quarry.operators import ml
from quarry.sources.sinks import write_lines

K = 4
MAX_ITER = 100
KMEANS_SEED = 0
SMOOTHING = 1.0
FOREST = dict(num_trees=3, max_depth=5, max_bins=32, seed=12345)


def _cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_specs").select("spec_id", "name", "features")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "health_records").select("record_id", "features", "label",
                                                                "split")


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the training split that carry a 0/1 label."""
    return _records(spark, data_dir).where((F.col("split") == "train")
                                           & F.col("label").isin(0.0, 1.0))


def _kmeans(spark: SparkSession, data_dir: str):
    cars = _cars(spark, data_dir)
    centers = ml.kmeans_fit(cars, K, MAX_ITER, KMEANS_SEED)
    return centers, ml.kmeans_assign(centers, cars)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres and sizes of a k = 4 fit on the car feature vectors."""
    centers, assigned = _kmeans(spark, data_dir)
    return ml.kmeans_clusters(centers, assigned)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every car with its nearest fitted centre."""
    _, assigned = _kmeans(spark, data_dir)
    return assigned.select("spec_id", "name", "cluster")


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted car names of each cluster."""
    _, assigned = _kmeans(spark, data_dir)
    return ml.cluster_members(assigned).select("cluster", "names")


def kmeans_car_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole clustering job: fit, assign, and list each cluster's names and size."""
    _, assigned = _kmeans(spark, data_dir)
    return ml.cluster_members(assigned)


def run_kmeans_car_clusters(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write one ``cluster<TAB>name,name,...`` line per cluster."""
    members = kmeans_car_clusters(spark, data_dir)
    write_lines(members.select(F.concat_ws("\t", F.col("cluster").cast("string"),
                                           F.array_join("names", ",")).alias("value")),
                output_dir)


def _naive_bayes(spark: SparkSession, data_dir: str):
    return ml.naive_bayes_fit(_training(spark, data_dir), SMOOTHING)


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and log feature likelihoods of the fitted naive Bayes model."""
    return ml.naive_bayes_parameters(_naive_bayes(spark, data_dir), spark)


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """A naive Bayes prediction for every health record."""
    scored = ml.predict(_naive_bayes(spark, data_dir), _records(spark, data_dir))
    return scored.select("record_id", "label", "prediction")


def naive_bayes_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set accuracy of the naive Bayes model."""
    scored = ml.predict(_naive_bayes(spark, data_dir), _training(spark, data_dir))
    return ml.accuracy(scored)


def _forest(spark: SparkSession, data_dir: str):
    return ml.random_forest_fit(_training(spark, data_dir), order_by="record_id", **FOREST)


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, node count and weight of each tree of the fitted forest."""
    return ml.forest_summary(_forest(spark, data_dir), spark)


def random_forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forest prediction for every health record, features kept."""
    scored = ml.predict(_forest(spark, data_dir), _records(spark, data_dir))
    return scored.select("record_id", "prediction", "features")


def random_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole forest job: train on labelled rows, score the unlabelled ones."""
    scoring = _records(spark, data_dir).where(F.col("split") == "score")
    scored = ml.predict(_forest(spark, data_dir), scoring)
    return scored.select("record_id", "prediction", "features")


def health_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right predictions of both models on records that they were not trained on."""
    return ml.cross_validated(_training(spark, data_dir), {
        "naive_bayes": lambda rows: ml.naive_bayes_fit(rows, SMOOTHING),
        "random_forest": lambda rows: ml.random_forest_fit(rows, order_by="record_id", **FOREST)})


def run_random_forest_scoring(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write one ``(prediction,[features])`` line per scored record."""
    write_lines(ml.format_prediction_lines(random_forest_scoring(spark, data_dir)), output_dir)
