"""Totals of a stream, kept as a log of changes that is folded at intervals.

Every micro-batch writes its changes to ``<root>/changes/batch_id=<id>``; a replayed batch
overwrites its own folder, so nothing is lost or counted twice.  Every few batches the changes
since the last time are folded into a table of all totals, so what a batch reads and writes does
not grow with the number of batches before it.  Current versions lie in two folders that take
turns, so the last complete one is found without a listing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of a folder, none before its first write."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish(rows: DataFrame, folder: str, number: int) -> None:
    """Make ``rows`` the current version of ``folder``; the one before stays readable."""
    rows.withColumn("version", F.lit(number)).write.mode("overwrite").parquet(
        f"{folder}/slot={number % 2}")


def version(spark: SparkSession, folder: str, schema: str, number: int) -> DataFrame:
    """Version ``number`` of ``folder``, without rows if it was never published."""
    rows = read_or_empty(spark, f"{folder}/slot={number % 2}", f"{schema}, version int")
    return rows.where(F.col("version") == number).drop("version")


def last_batch(spark: SparkSession, output_dir: str) -> int:
    """Number of the last completed micro-batch, -1 before the first."""
    done = [r["batch"] for slot in (0, 1) for r in read_or_empty(
        spark, f"{output_dir.rstrip('/')}/done/slot={slot}", "batch long").collect()]
    return max(done, default=-1)


def mark_done(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record that all output of a micro-batch is written."""
    publish(spark.createDataFrame([(batch_id,)], "batch long").coalesce(1), f"{root}/done", batch_id)


@dataclass(frozen=True)
class FoldedTotals:
    """A ``count`` per combination of ``keys``; ``merge`` makes one count of several changes."""

    keys: dict[str, str]
    merge: Callable[[str], Column]
    fold_every: int

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in {**self.keys, "count": "long"}.items())

    def write(self, changes: DataFrame, root: str, batch_id: int) -> None:
        """Log the changes of one micro-batch, fold the log if it is time, and mark it done."""
        spark = changes.sparkSession
        changes.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
        if (batch_id + 1) % self.fold_every == 0:
            fold = batch_id // self.fold_every
            publish(self._after(spark, root, batch_id, fold), f"{root}/totals", fold + 1)
        mark_done(spark, root, batch_id)

    def current(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """The totals after the last completed micro-batch."""
        batch_id = last_batch(spark, output_dir)
        return self._after(spark, output_dir.rstrip("/"), batch_id,
                           (batch_id + 1) // self.fold_every)

    def _after(self, spark: SparkSession, root: str, batch_id: int, fold: int) -> DataFrame:
        """Totals after ``batch_id``, from folding number ``fold`` and the changes since."""
        rows = version(spark, f"{root}/totals", self.schema, fold)
        later = [f"{root}/changes/batch_id={b}"
                 for b in range(fold * self.fold_every, batch_id + 1)]
        if later:
            rows = rows.unionByName(spark.read.schema(self.schema).parquet(*later))
        return rows.groupBy(*self.keys).agg(self.merge("count").alias("count"))
