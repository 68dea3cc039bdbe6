"""Exact duplicates by sorting documents on their normalised content.

Sampled splitters divide the normalised texts into ranges, an external sort inside each
range puts equal texts next to each other, and whole texts are compared between neighbours.
The smallest id of each run of equal texts stays.

The sort key begins with the first characters of the text and its SHA-256, so that the
sampled splitters stay small and documents that share a long header still spread out.  A text
with very many copies would fill one range; such texts are found first by counting hashes, and
their copies are aggregated where they are read instead of being sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.core import stored

#: At most this many texts are treated as frequent, which bounds the broadcast of their groups.
MAX_FREQUENT = 20_000
KEY_CHARS = 32


def normalised(text: Column) -> Column:
    """``text`` with every run of white space replaced by one blank; null counts as empty.

    Single blanks already have their final form, so only the other runs are matched.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among the documents whose normalised text is equal, and
    ``kept`` marks that document.  Null and empty texts form one group.  Columns of ``docs``
    other than the two named ones are ignored; an empty table gives an empty result.
    """
    text = normalised(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("body")).withColumn(
        "sha", F.sha2(F.col("body").cast("binary"), 256))
    ids = stored(texts.select("id", "sha"), "content-ids")
    limit = max(100, ids.count() // MAX_FREQUENT)
    frequent = stored(ids.groupBy("sha").count().where(F.col("count") > limit).select("sha"),
                      "frequent-texts")

    sort_key = ["head", "sha", "body"]
    ordered = (texts.join(F.broadcast(frequent), "sha", "left_anti")
               .withColumn("head", F.substring("body", 1, KEY_CHARS))
               .repartitionByRange("head", "sha").sortWithinPartitions(*sort_key))
    run = Window.partitionBy(*sort_key)
    rare = ordered.select("id", F.min("id").over(run).alias("keep_id"),
                          F.count(F.lit(1)).over(run).alias("group_size"), "sha")

    groups = (texts.join(F.broadcast(frequent), "sha", "left_semi").groupBy("sha", "body")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .drop("body"))
    common = ids.join(F.broadcast(groups), "sha").select("id", "keep_id", "group_size", "sha")
    return rare.unionByName(common).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))
