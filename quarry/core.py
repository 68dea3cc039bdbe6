"""Helpers shared by every module: table access, stored intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses ``spark.checkpoint.dir`` or the folder already set on the context.  Only a
    local-mode session without one gets a fresh scratch folder; a cluster session
    without a shared checkpoint folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running "
                "iterative or streaming jobs")
        configured = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This fixes the rows (later steps never recompute them differently) and cuts the
    lineage: a lost executor costs only the tasks that it was running.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ordered_positions(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Number the rows 1, 2, ... in the order of ``order_cols`` without a one-task window.

    The rows are range-partitioned and sorted, and stored once with their partition
    and their place in it.  One count per partition then gives the running offsets.  The
    order columns must identify rows uniquely for positions to be repeatable.
    """
    ordered = stored(df.orderBy(*order_cols).select(
        "*", F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mono")), "ordered")
    per_part = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"),
                                            F.min("__mono").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("__part", "__first",
                              F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    position = F.col("__offset") + F.col("__mono") - F.col("__first") + 1
    return ordered.join(offsets, "__part").select(position.alias(name), *df.columns)
