"""Website jobs over the raw log lines of the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.core import read_table
from quarry.operators import visits
from quarry.sources import delimited

LOGS = "Website/Website-Logs/"


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = delimited.lines_under(read_table(spark, data_dir, "landing_lines"), LOGS)
    return visits.parse_hits(lines.where("line_no > 0"))


def website_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per uninterrupted series of hits from one address."""
    return visits.visits(_hits(spark, data_dir).where("reason IS NULL"))


def quarantined_website_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that are no hits, with their place and the reason."""
    return _hits(spark, data_dir).where("reason IS NOT NULL").select(
        "path", "line_no", "value", "reason")


def run_website_visits(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the visits, and the lines set aside beside them."""
    root = output_dir.rstrip("/")
    website_visits(spark, data_dir).write.mode("overwrite").parquet(f"{root}/visits")
    quarantined_website_lines(spark, data_dir).write.mode("overwrite").parquet(f"{root}/quarantine")
