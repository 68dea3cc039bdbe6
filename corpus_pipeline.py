"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  All but the last return the columns
of the documents table, extra ones unchanged.

Ids must be unique.  Null and empty texts have no language, so the first stage drops them; the others
let them pass.  Of equal texts one stays.  A stage without documents returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.core import read_table, stored
from quarry.llm import jobs, language_id, line_runs, parity_join, secret_scan

#: Below this a prediction is hardly better than a guess among the learned languages.
MIN_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised, and set ``lang`` to it."""
    scored = language_id.predict_languages(docs, language_id.fit_languages(docs))
    kept = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score")
                                                          >= MIN_LANGUAGE_SCORE)
    return scored.where(kept).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that repeat an earlier passage; whole copies go."""
    return _counted(line_runs.remove_repeated_lines(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    groups = parity_join.similar_documents(docs).where("component_id = doc_id")
    return docs.join(groups.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder; every document stays."""
    found = secret_scan.find_secrets(docs, spans_col="__secrets")
    return _counted(secret_scan.redact(found, spans_col="__secrets")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return jobs.pack_documents(docs)


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
