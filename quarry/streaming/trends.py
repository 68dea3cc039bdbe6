"""Word totals per calendar day over a stream of files that may come late or more than once.

A line is known by its file, its number and its text.  It counts once, on the day of its earliest
delivery.  The state remembers that day for every line, many lines to a state entry.  If a later
micro-batch brings an earlier delivery, the line is taken off the day it was counted on and added
to the right one, so the totals written before are corrected however late it comes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from quarry.streaming.changelog import FoldedTotals
from quarry.streaming.counts import FOLD_EVERY, normalized_words, sentence_words
from quarry.streaming.sources import started

#: Neighbouring lines of a file whose days are remembered together.
LINES_PER_ENTRY = 1000


def _daily(fold_every: int) -> FoldedTotals:
    return FoldedTotals({"day": "date", "word": "string"}, F.sum, fold_every)


def dated_lines(lines: DataFrame) -> DataFrame:
    """``value, day, weight``: 1 where a line starts to count on a day, -1 where it no longer does.

    ``lines`` is a stream of ``file_name, line_no, value, written_at`` without nulls.  The function is
    defined here so that it is shipped to the Python workers by value.
    """
    def move_lines(key, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else {}
        for part in parts:
            moves = []
            for line, value, day in zip(part["line"], part["value"], part["day"].tolist()):
                before = known.get(line)
                if before is None or day < before:
                    known[line] = day
                    moves.append((value, day, 1))
                    if before is not None:
                        moves.append((value, before, -1))
            yield pd.DataFrame(moves, columns=["value", "day", "weight"])
        state.update((json.dumps(known),))

    entry = F.floor(F.col("line_no") / LINES_PER_ENTRY).alias("entry")
    moved = (lines.select("file_name", entry, "value", F.unix_date(F.to_date("written_at")).alias("day"),
                          F.concat_ws(" ", "line_no", F.md5("value")).alias("line"))
             .groupBy("file_name", "entry")
             .applyInPandasWithState(move_lines, "value string, day int, weight int", "days string",
                                     "append", "NoTimeout"))
    return moved.select("value", F.date_from_unix_date("day").alias("day"), "weight")


def run_daily_totals(lines: DataFrame, stopwords: DataFrame, output_dir: str, checkpoint: str,
                     every: str | None = None, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep the totals of lower-cased words without stop words per day (``every``: see ``started``)."""
    root = output_dir.rstrip("/")

    def write_batch(moved: DataFrame, batch_id: int) -> None:
        words = normalized_words(sentence_words(moved, "value", "day", "weight"), stopwords)
        changes = words.groupBy("day", "word").agg(F.sum("weight").alias("count"))
        _daily(fold_every).write(changes.where("count != 0"), root, batch_id)

    return started(dated_lines(lines).writeStream.outputMode("append").foreachBatch(write_batch)
                   .option("checkpointLocation", checkpoint), every)


def daily_trends(spark: SparkSession, output_dir: str, fold_every: int = FOLD_EVERY) -> DataFrame:
    """``day, word, count, change`` after the last completed micro-batch (``fold_every`` as it ran).

    ``change`` compares with the calendar day before, on which a word without a row occurred 0 times.
    """
    totals = _daily(fold_every).current(spark, output_dir).where("count > 0")
    days = Window.partitionBy("word").orderBy("day")
    follows = F.lag("day").over(days) == F.date_sub("day", 1)
    before = F.when(follows, F.lag("count").over(days)).otherwise(0)
    return totals.select("day", "word", "count", (F.col("count") - before).alias("change"))
