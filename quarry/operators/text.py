"""Batch text operators: tokenizing, stop-word removal, word counts and rankings.

All of them are declarative: one scan, a ``Generate`` for the tokens, a partial and a
final hash aggregate around one exchange, and ``TakeOrderedAndProject`` for top-k.
Hot words are absorbed by the partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.core import stored
from quarry.functions import text as T

# ---------------------------------------------------------------- tokenizers


def _explode_tokens(df: DataFrame, tokens: Column, keys: list[str]) -> DataFrame:
    return (df.select(*keys, F.posexplode(tokens).alias("position", "word"))
            .select(*keys, F.col("position").cast("int").alias("position"), "word"))


def tokenize_whitespace(df: DataFrame, col: str = "value", keys=("line_no",)) -> DataFrame:
    """One row per whitespace-separated token: ``keys``, position, word (case kept)."""
    return _explode_tokens(df, T.whitespace_tokens(F.col(col)), list(keys))


def tokenize_delimited(df: DataFrame, delimiters: str, col: str = "value",
                       keys=("line_no",)) -> DataFrame:
    """One row per delimiter-separated token, trimmed and lower-cased."""
    return _explode_tokens(df, T.delimited_tokens(F.col(col), delimiters), list(keys))


def tokenize_fields(df: DataFrame, col: str = "value", keys=("line_no",),
                    separators: str = T.FIELD_SEPARATORS) -> DataFrame:
    """One row per field between single separators; empty fields kept; lower-cased."""
    return _explode_tokens(df, T.field_tokens(F.col(col), separators), list(keys))


def tokenize_sentences(df: DataFrame, col: str = "value",
                       keys=("file_name", "line_no")) -> DataFrame:
    """One row per word between runs of whitespace, digits and punctuation; case kept."""
    return _explode_tokens(df, T.sentence_tokens(F.col(col)), list(keys))


# ---------------------------------------------------------------- stop words


def remove_stopwords(words: DataFrame, stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Drop rows whose ``col`` equals an entry of ``stopwords.item`` exactly (anti join)."""
    stop = stopwords.select(F.col("item").alias("__stop")).distinct()
    return words.join(stop, words[col] == stop["__stop"], "left_anti")


def normalize_words(words: DataFrame, stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Lower-case ``col`` and drop entries of the stop list."""
    lowered = words.withColumn(col, F.lower(F.col(col)))
    return remove_stopwords(lowered, stopwords, col)


# ---------------------------------------------------------------- counts


def count_words(words: DataFrame, col: str = "word") -> DataFrame:
    """``(word, count)`` per distinct value of ``col``."""
    return words.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Case-sensitive counts of whitespace-separated tokens."""
    words = lines.select(F.explode(T.whitespace_tokens(F.col(col))).alias("word"))
    return count_words(words)


def title_words(lines: DataFrame, delimiters: str, stopwords: DataFrame,
                col: str = "value") -> DataFrame:
    """Delimited, trimmed, lower-cased tokens with stop words removed (``word`` only)."""
    words = lines.select(F.explode(T.delimited_tokens(F.col(col), delimiters)).alias("word"))
    return remove_stopwords(words, stopwords)


def title_count(lines: DataFrame, delimiters: str, stopwords: DataFrame,
                col: str = "value") -> DataFrame:
    """Counts of non-stop title words."""
    return count_words(title_words(lines, delimiters, stopwords, col))


# ---------------------------------------------------------------- rankings


def top_titles(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words; the larger word wins a tie.  Output ascending."""
    top = counts.orderBy(F.desc("count"), F.desc("word")).limit(n)
    return top.orderBy("count", "word")


def top_title_statistics(top: DataFrame, n: int = 10) -> DataFrame:
    """Integer Sum, Mean, Min, Max and Var of the counts of a top-``n`` list.

    Mean and Var divide by the parameter ``n`` even when fewer rows exist; Var uses
    the truncated mean.  Squares are taken in ``decimal(38,0)`` so nothing overflows.
    No rows for an empty input.
    """
    c = F.col("count").cast("decimal(38,0)")
    agg = top.agg(F.count(F.lit(1)).alias("m"), F.sum(c).alias("s"), F.sum(c * c).alias("s2"),
                  F.min("count").alias("mn"), F.max("count").alias("mx"))
    mean = F.expr(f"s div {n}")
    var = F.expr(f"(s2 - 2 * (s div {n}) * s + CAST(m AS DECIMAL(38,0)) * (s div {n}) * (s div {n}))"
                 f" div {n}")
    stats = agg.where("m > 0").select(
        F.col("s").cast("bigint").alias("Sum"), mean.cast("bigint").alias("Mean"),
        F.col("mn").cast("bigint").alias("Min"), F.col("mx").cast("bigint").alias("Max"),
        var.cast("bigint").alias("Var"))
    return stats.unpivot([], ["Mean", "Sum", "Min", "Max", "Var"], "stat", "value")


def sorted_head(counts: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` rows by count descending, then word ascending, numbered from 1."""
    head = counts.orderBy(F.desc("count"), F.asc("word")).limit(limit)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return head.select(F.row_number().over(w).cast("int").alias("position"), "word", "count")


def result_digest(head: DataFrame) -> DataFrame:
    """MD5 of ``word<TAB>count<LF>`` lines of a numbered head, concatenated in order."""
    lines = head.select(F.struct(
        "position", F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string"),
                             F.lit("\n")).alias("line")).alias("row"))
    ordered = lines.agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return ordered.select(F.md5(F.array_join(F.transform("rows", lambda r: r["line"]), ""))
                          .alias("md5"))


def approx_vocabulary(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, relative error ``rsd``)."""
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def frequent_words(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Words holding at least ``share`` of all occurrences, with their counts.

    The total comes from a scalar subquery over the same counts; the counts are exact,
    so every reported figure is within any approximation bound.
    """
    total = counts.select(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= F.lit(share) * total)
            .select("word", F.col("count").cast("double").alias("est_count")))


# ---------------------------------------------------------------- search


def search_index(lines: DataFrame, delimiters: str, stopwords: DataFrame,
                 col: str = "value") -> DataFrame:
    """``word, line_no, occurrences, weight``: the lines that hold each word.

    ``weight`` is the number of occurrences times ``ln(lines / lines with the word)``, so words that
    most lines hold count little.  Stop words and empty words are left out.  The list is stored once,
    so that the join with the line counts can split the rows of a very frequent word.
    """
    words = tokenize_delimited(lines, delimiters, col).where("word != ''")
    found = stored(remove_stopwords(words, stopwords).groupBy("word", "line_no").agg(
        F.count(F.lit(1)).alias("occurrences")), "postings")
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(F.lit(float(lines.count())) / F.col("holding"))
    return found.join(spread, "word").select(
        "word", F.col("line_no").cast("bigint").alias("line_no"), "occurrences",
        (F.col("occurrences") * rarity).alias("weight"))
