"""Running word counts and running top-N over a stream of lines.

* ``word_totals``: ``groupBy(word).count()`` in update mode; the state store keeps one
  total per word and the partial aggregate absorbs hot words before the shuffle.
* ``running_count``: one output row per occurrence carrying the running total.  Tasks count their
  own lines first, the state of a word hands out a range of numbers for each count, and the
  ranges are written out by all tasks, so a hot word is no burden to any of them.
* ``run_word_totals`` logs the changed totals of every micro-batch and folds the log into a table of
  all totals every ``FOLD_EVERY`` batches.
* ``run_top_words``: after every micro-batch the changed totals are merged with the
  previous batch's top-N.  Totals only grow, so the new top-N is always among the old
  top-N and the changed words; no full state scan or complete-mode sort is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from quarry.functions import text as T
from quarry.streaming.changelog import FoldedTotals, last_batch, mark_done, publish, version
from quarry.streaming.sources import started

#: Micro-batches between two foldings of the log of changes.
FOLD_EVERY = 20
#: Numbers of one word that one row stands for until they are written out.
NUMBERS_PER_RANGE = 10_000
CHANGES = "word string, count long"
TOP = "position int, word string, count long"


def sentence_words(lines: DataFrame, col: str = "value", *keep: str) -> DataFrame:
    """Words of each line, split on runs of whitespace, digits and punctuation.

    Every word carries the columns ``keep`` of its line.
    """
    return lines.select(*keep, F.explode(T.sentence_tokens(F.col(col))).alias("word"))


def normalized_words(words: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Lower-cased words without the entries of a (static, size-checked) stop list."""
    stop = stopwords.select(F.col("item").alias("__stop")).distinct()
    lowered = words.withColumn("word", F.lower("word"))
    return lowered.join(stop, lowered["word"] == stop["__stop"], "left_anti")


def word_totals(words: DataFrame) -> DataFrame:
    """Running total per word (use with the update output mode)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_count(words: DataFrame) -> DataFrame:
    """``(word, count)`` for every occurrence: 1, 2, 3, ... per word.

    The functions are defined here so that they are shipped to the Python workers by value and the
    package need not be installed on them.
    """
    most = NUMBERS_PER_RANGE

    def count_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")],
                                             ["word", "n"])

    def hand_out_numbers(key, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        before = int(state.get[0]) if state.exists else 0
        total = before + sum(int(part["n"].sum()) for part in parts)
        state.update((total,))
        starts = range(before + 1, total + 1, most)
        yield pd.DataFrame({"word": key[0], "low": starts,
                            "size": [min(most, total - s + 1) for s in starts]})

    ranges = (words.select("word").mapInArrow(count_part, "word string, n long").groupBy("word")
              .applyInPandasWithState(hand_out_numbers, "word string, low long, size long",
                                      "seen long", "append", "NoTimeout")
              .select("word", "low", (F.col("low") + F.col("size") - 1).alias("high")))
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(parts).select("word", F.explode(F.sequence("low", "high"))
                                            .alias("count"))


def run_running_count(words: DataFrame, output_dir: str, checkpoint: str,
                      every: str | None = None) -> StreamingQuery:
    """Append the per-occurrence totals to a Parquet file sink (``every``: see ``started``)."""
    return started(running_count(words).writeStream.outputMode("append").format("parquet")
                   .option("path", output_dir).option("checkpointLocation", checkpoint), every)


def _word_totals_log(fold_every: int) -> FoldedTotals:
    """Changes carry the whole total of a word, and totals only grow."""
    return FoldedTotals({"word": "string"}, F.max, fold_every)


def run_word_totals(words: DataFrame, output_dir: str, checkpoint: str,
                    every: str | None = None, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Write the changed totals of every micro-batch to ``<output_dir>/changes/batch_id=<id>``.

    A replayed batch overwrites its own folder, so the sink is exactly-once.  Every ``fold_every``
    batches the changes since the last time are folded into the table of all totals.
    """
    log, root = _word_totals_log(fold_every), output_dir.rstrip("/")
    return started(word_totals(words).writeStream.outputMode("update")
                   .foreachBatch(lambda changed, batch_id: log.write(changed, root, batch_id))
                   .option("checkpointLocation", checkpoint), every)


def final_totals(spark: SparkSession, output_dir: str, fold_every: int = FOLD_EVERY) -> DataFrame:
    """Latest total per word after the last completed micro-batch (``fold_every`` as it ran)."""
    return _word_totals_log(fold_every).current(spark, output_dir)


def report_line(top: DataFrame) -> DataFrame:
    """``top-words = [ (w , c) , ... ]`` from a numbered top list (one row)."""
    entry = F.struct("position", F.concat(F.lit("("), F.col("word"), F.lit(" , "),
                                          F.col("count").cast("string"), F.lit(")")).alias("e"))
    entries = top.agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return entries.select(F.concat(F.lit("top-words = [ "),
                                   F.array_join(F.transform("entries", lambda x: x["e"]), " , "),
                                   F.lit(" ]")).alias("report"))


def _ranked(totals: DataFrame, n: int) -> DataFrame:
    top = totals.orderBy(F.desc("count"), F.asc("word")).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "word", "count")


def run_top_words(words: DataFrame, output_dir: str, checkpoint: str, n: int = 10,
                  every: str | None = None) -> StreamingQuery:
    """Keep the running top-``n`` and its report line current after every micro-batch.

    ``<output_dir>/changes/batch_id=<id>`` and ``<output_dir>/report/batch_id=<id>`` log the changed
    totals and the report line of each batch; ``final_top`` reads the current list.
    """
    root = output_dir.rstrip("/")

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changes = f"{root}/changes/batch_id={batch_id}"
        changed.write.mode("overwrite").parquet(changes)
        # read back, because a second use of ``changed`` would run the whole batch again
        candidates = spark.read.schema(CHANGES).parquet(changes).unionByName(
            version(spark, f"{root}/top", TOP, batch_id - 1).select("word", "count"))
        merged = candidates.groupBy("word").agg(F.max("count").alias("count"))
        publish(_ranked(merged, n), f"{root}/top", batch_id)
        report_line(version(spark, f"{root}/top", TOP, batch_id)).write.mode("overwrite").parquet(
            f"{root}/report/batch_id={batch_id}")
        mark_done(spark, root, batch_id)

    return started(word_totals(words).writeStream.outputMode("update").foreachBatch(write_batch)
                   .option("checkpointLocation", checkpoint), every)


def final_top(spark: SparkSession, output_dir: str, what: str = "top") -> DataFrame:
    """The top list (or report) after the last completed batch."""
    batch_id, root = last_batch(spark, output_dir), output_dir.rstrip("/")
    if what == "top":
        return version(spark, f"{root}/top", TOP, batch_id)
    if batch_id < 0:
        return spark.createDataFrame([], "report string")
    return spark.read.schema("report string").parquet(f"{root}/report/batch_id={batch_id}")
