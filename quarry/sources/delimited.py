"""Delimited text with a declared all-string schema, and trees of tab-separated files.

Lines are split with ``split(value, sep, -1)`` and fields are taken by position with
``get``, so a field present but empty stays ``''`` while a missing trailing field is
NULL.  The CSV reader would turn both into NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_fields(col, sep: str):
    """All fields of a delimited line, trailing empty fields included."""
    return F.split(col, re.escape(sep), -1)


def read_delimited(lines: DataFrame, columns: list[str], sep: str = "|", col: str = "value",
                   keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Apply an all-string schema: field ``i`` fills ``columns[i]``; extra fields drop."""
    fields = split_fields(F.col(col), sep)
    return lines.select(*keep, *[F.get(fields, i).alias(c) for i, c in enumerate(columns)])


def lines_under(landing: DataFrame, prefix: str) -> DataFrame:
    """Landing lines of every file whose path starts with ``prefix``."""
    return landing.where(F.col("path").startswith(prefix))


def tree_rows(landing: DataFrame, root: str = "Website/", sep: str = "\t") -> DataFrame:
    """Data lines of the tab-separated files under ``root``: folder, path, line_no, fields.

    ``folder`` is the path segment after ``root``; line 0 of each file is its header
    and gives no row.  Fields are kept exactly, empty ones as ``''``.
    """
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    return (lines_under(landing, root).where(F.col("line_no") > 0)
            .select(F.substring_index(rel, "/", 1).alias("folder"), "path",
                    F.col("line_no").cast("int").alias("line_no"),
                    split_fields(F.col("value"), sep).alias("fields")))


def tree_headers(landing: DataFrame, root: str = "Website/", sep: str = "\t") -> DataFrame:
    """The header fields of each folder: the line 0 of its first file by path."""
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    heads = (lines_under(landing, root).where(F.col("line_no") == 0)
             .select(F.substring_index(rel, "/", 1).alias("folder"), "path",
                     split_fields(F.col("value"), sep).alias("header")))
    return heads.groupBy("folder").agg(F.min_by("header", "path").alias("header"))
