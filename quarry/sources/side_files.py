"""Side files kept as lines of a landing table: stop lists, delimiter sets, league ids.

A landing table has one row per line of a landed file: ``path``, ``line_no`` and
``value``.  Filters on ``path`` reach the Parquet scan, so only the side file's row
groups are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOPWORDS_PATH = "misc/stopwords.txt"
STREAM_STOPWORDS_PATH = "misc/stream_stopwords.txt"
DELIMITERS_PATH = "misc/delimiters.txt"


def file_lines(landing: DataFrame, path: str) -> DataFrame:
    """The lines ``(line_no, value)`` of one landed file."""
    return landing.where(F.col("path") == path).select("line_no", "value")


def read_lookup(landing: DataFrame, path: str) -> DataFrame:
    """A one-entry-per-line list as a single ``item`` column; entries are not trimmed."""
    return file_lines(landing, path).select(F.col("value").alias("item")).distinct()


def read_delimiters(landing: DataFrame, path: str = DELIMITERS_PATH) -> str:
    """The characters of the single line of a delimiter file.

    This is a scalar parameter of the tokenizer, so its one line is fetched to the
    driver; a file with more than one line is rejected.
    """
    rows = file_lines(landing, path).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"{path}: expected exactly one line of delimiters, found {len(rows)}")
    return rows[0]["value"]


def read_id_list(landing: DataFrame, path: str) -> DataFrame:
    """Decimal ids, one per line, as a distinct ``id bigint`` column; other lines are skipped."""
    ids = F.expr("try_cast(trim(value) AS BIGINT)")
    return (file_lines(landing, path)
            .where(F.trim("value").rlike("^[0-9]+$"))
            .select(ids.alias("id"))
            .where(F.col("id").isNotNull())
            .distinct())
