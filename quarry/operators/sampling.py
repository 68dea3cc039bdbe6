"""Seeded sampling of lines with replacement, and the sampled top-words job.

Draw ``i`` picks line ``int(first 15 hex digits of sha1(seed + ':' + i)) mod P``.
The draws are a pure function of (seed, i), so they are generated in parallel from
``spark.range`` with no driver-side random state and no dependence on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators.text import count_words, remove_stopwords


def normalize_seed(seed: str) -> str:
    """Seeds are compared trimmed and lower-cased."""
    return seed.strip().lower()


def sample_indexes(spark: SparkSession, seed: str, n: int, population) -> DataFrame:
    """``n`` draws ``(draw, line_no)`` with replacement from ``[0, population)``.

    ``population`` may be an int or a scalar Column (for example a scalar subquery).
    """
    s = normalize_seed(seed)
    digest = F.sha1(F.concat(F.lit(s + ":"), F.col("id").cast("string")))
    value = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    pop = population if not isinstance(population, int) else F.lit(population)
    return spark.range(n).select(F.col("id").alias("draw"),
                                 F.pmod(value, pop.cast("bigint")).alias("line_no"))


def sample_population(lines: DataFrame, cap: int = 50_000):
    """``min(cap, number of lines)`` as a scalar subquery column."""
    return lines.select(F.least(F.count(F.lit(1)), F.lit(cap))).scalar()


def take_lines(lines: DataFrame, draws: DataFrame) -> DataFrame:
    """Inner join of draws to lines on ``line_no``; a line drawn twice appears twice.

    Few draws are broadcast by their size in bytes, and the line table stays in place.
    """
    return draws.join(lines.select("line_no", "value"), "line_no").select("draw", "line_no", "value")


def sampled_top_words(spark: SparkSession, lines: DataFrame, stopwords: DataFrame,
                      seed: str, n: int = 10_000, k: int = 21,
                      population_cap: int = 50_000) -> DataFrame:
    """The ``k`` most frequent non-stop field tokens in ``n`` seeded draws of lines.

    Ties go to the smaller word; fewer rows are returned when fewer words exist.
    """
    draws = sample_indexes(spark, seed, n, sample_population(lines, population_cap))
    picked = take_lines(lines, draws)
    words = picked.select(F.explode(T.field_tokens(F.col("value"))).alias("word"))
    counts = count_words(remove_stopwords(words, stopwords))
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "word", "count")
