"""Title and line text jobs over the ``title_lines`` and ``landing_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.core import read_table
from quarry.operators import sampling
from quarry.operators import text as ops
from quarry.sources import side_files
from quarry.sources.sinks import read_key_values, write_key_values

TOP_N = 10
HEAD_ROWS = 100
SAMPLE_SEED = "user-0001"
SAMPLE_DRAWS = 10_000
SAMPLE_TOP_K = 21


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_lines")


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def _stopwords(spark, data_dir):
    return side_files.read_lookup(_landing(spark, data_dir), side_files.STOPWORDS_PATH)


def _delimiters(spark, data_dir):
    return side_files.read_delimiters(_landing(spark, data_dir))


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of non-stop title words (delimited, trimmed, lower-cased)."""
    return ops.title_count(_titles(spark, data_dir), _delimiters(spark, data_dir),
                           _stopwords(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive counts of every whitespace-separated title token."""
    return ops.word_count(_titles(spark, data_dir))


def title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of non-stop title words."""
    return title_counts(spark, data_dir)


def top_titles(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent non-stop title words, listed by count ascending."""
    return ops.top_titles(title_counts(spark, data_dir), n)


def top_title_statistics(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Integer Sum, Mean, Min, Max and Var of the top-``n`` title word counts."""
    return ops.top_title_statistics(top_titles(spark, data_dir, n), n)


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of every title line with their positions."""
    return ops.tokenize_whitespace(_titles(spark, data_dir))


def tokenize_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited, trimmed, lower-cased tokens of every title line."""
    return ops.tokenize_delimited(_titles(spark, data_dir), _delimiters(spark, data_dir))


def tokenize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields between single separator characters of every title line, lower-cased."""
    return ops.tokenize_fields(_titles(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited title tokens without stop words, positions counted before removal."""
    tokens = tokenize_delimited(spark, data_dir)
    return ops.remove_stopwords(tokens, _stopwords(spark, data_dir))


def take_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title line of every seeded draw, once per draw."""
    lines = _titles(spark, data_dir)
    draws = sampling.sample_indexes(spark, SAMPLE_SEED, SAMPLE_DRAWS,
                                    sampling.sample_population(lines))
    return sampling.take_lines(lines, draws)


def sampled_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 most frequent non-stop words of 10,000 seeded draws of title lines."""
    return sampling.sampled_top_words(spark, _titles(spark, data_dir),
                                      _stopwords(spark, data_dir), SAMPLE_SEED,
                                      SAMPLE_DRAWS, SAMPLE_TOP_K)


def sorted_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 title word counts by count descending, then word."""
    return ops.sorted_head(title_counts(spark, data_dir), HEAD_ROWS)


def result_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 fingerprint of the sorted head of the title word counts."""
    return ops.result_digest(sorted_head(spark, data_dir))


def approx_title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-stop title words."""
    words = ops.title_words(_titles(spark, data_dir), _delimiters(spark, data_dir),
                            _stopwords(spark, data_dir))
    return ops.approx_vocabulary(words)


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words holding at least 1% of all non-stop word occurrences."""
    return ops.frequent_words(title_counts(spark, data_dir), 0.01)


def title_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title lines that hold each non-stop word, rare words weighted higher."""
    return ops.search_index(_titles(spark, data_dir), _delimiters(spark, data_dir),
                            _stopwords(spark, data_dir))


# ------------------------------------------------------------------ jobs with outputs


def run_word_count(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write ``word<TAB>count`` lines of the whitespace word count."""
    write_key_values(word_count(spark, data_dir), output_dir, "word", "count")


def run_title_count(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write ``word<TAB>count`` lines of the title word count."""
    write_key_values(title_counts(spark, data_dir), output_dir, "word", "count")


def run_top_titles(spark: SparkSession, data_dir: str, output_dir: str,
                   n: int = TOP_N) -> DataFrame:
    """Write the title counts to ``<output_dir>/counts``, then the top ``n`` from them."""
    counts_dir = f"{output_dir.rstrip('/')}/counts"
    write_key_values(title_counts(spark, data_dir), counts_dir, "word", "count")
    counts = read_key_values(spark, counts_dir, "string", "bigint").select(
        F.col("key").alias("word"), F.col("value").alias("count"))
    top = ops.top_titles(counts, n)
    write_key_values(top.coalesce(1), f"{output_dir.rstrip('/')}/top", "word", "count")
    return top


def run_title_search_index(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the index to a new folder in word order.

    A filter on ``word`` then reads only the files and row groups whose range holds that word.
    """
    order = ["word", "line_no"]
    (title_search_index(spark, data_dir).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.parquet(output_dir))


# ------------------------------------------------------------------ stream lines in batch


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every stream line with file, line and position; case kept."""
    return ops.tokenize_sentences(read_table(spark, data_dir, "stream_lines"))


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased stream words without the stream stop list, with their positions."""
    stop = side_files.read_lookup(_landing(spark, data_dir), side_files.STREAM_STOPWORDS_PATH)
    return ops.normalize_words(tokenize_sentences(spark, data_dir), stop)
