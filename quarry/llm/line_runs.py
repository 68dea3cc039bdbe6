"""Repeated runs of lines across a corpus, found by prefix doubling over line ids.

Every line gets an id from its content, so a document is a sequence of ids.  Positions from
which one line repeats are grouped; the groups of two, four, eight lines and so on follow by
adding to each position the one where its run goes on.  A group is an interval of the
corpus's suffix array whose members share that many lines.  A round covers several doublings, and
only repeated positions survive it, so the rounds are few, shrink fast and end with the longest
repeated run.

Within a group all but the first position are later copies.  Neighbouring copies of the same
earlier passage are joined to one run, and runs with enough words are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.core import scratch_path, stored

MIN_WORDS = 10
#: Doublings of the run length in one round.  Every round costs Spark's driver time and memory.
DOUBLINGS = 3


def _line_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, line, code, before, after``: each line's content id and the words up to it."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for i, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = 0
                    for line, content in enumerate((text or "").split("\n")):
                        more = words + len(content.split())
                        code = blake2b(content.strip().encode(), digest_size=8).digest()
                        rows.append((i, line, int.from_bytes(code, "little", signed=True),
                                     words, more))
                        words = more
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["id", "line", "code", "before", "after"])

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        number, "id bigint, line int, code bigint, before bigint, after bigint")


def _longer(positions: DataFrame, length: int) -> DataFrame:
    """Runs of two, four and so on times ``length`` lines that begin at ``positions``.

    A run is joined with the one that begins where it ends.  All doublings look ahead in the same
    sorted documents.
    """
    runs = positions.select("id", "line", "before", F.struct("length", "code", "after").alias("run"))
    names = [f"run_{i}" for i in range(DOUBLINGS)]
    for name in names:
        ahead = Window.partitionBy("id").orderBy("line").rangeBetween(length, length)
        length *= 2
        joined = F.struct(F.lit(length).alias("length"),
                          F.xxhash64("run.code", "next.code").alias("code"),
                          F.col("next.after").alias("after"))
        runs = (runs.withColumn("next", F.first("run").over(ahead))
                .withColumn("run", F.when(F.col("run").isNotNull() & F.col("next").isNotNull(), joined))
                .withColumn(name, F.col("run")))
    return runs.select("id", "line", "before", F.inline(F.array_compact(F.array(*names))))


def _repeated(positions: DataFrame, path: str) -> DataFrame:
    """The positions whose run occurs more than once, with the first such position.

    They are written to ``path`` and read back.
    """
    same = ["length", "code"]
    first = stored(positions.groupBy(*same)
                   .agg(F.min(F.struct("id", "line")).alias("first"),
                        F.count(F.lit(1)).alias("copies"))
                   .where("copies > 1").drop("copies"), "first-copies")
    found = positions.join(first, same)
    found.write.parquet(path)
    return found.sparkSession.read.schema(found.schema).parquet(path)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id, first_line, last_line`` of runs of lines that are copies of an earlier passage.

    Earlier means a smaller id, or the same document further up.  White space around a line
    does not matter.  Runs may overlap; runs of fewer than ``min_words`` words are left out.

    The results of all rounds are read at once in the end.  So the plan of the result, and the memory
    it takes on Spark's driver, does not grow with the rounds.
    """
    spark = docs.sparkSession
    length, paths = 1, [scratch_path(spark, "repeated-lines")]
    positions = _repeated(_line_ids(docs, id_col, text_col).withColumn("length", F.lit(1)), paths[0])
    while not positions.isEmpty():
        paths.append(scratch_path(spark, "repeated-lines"))
        longer = _repeated(_longer(positions, length), paths[-1])
        length <<= DOUBLINGS
        positions = longer.where(F.col("length") == length)
    copies = (spark.read.schema(positions.schema).parquet(*paths)
              .where(F.struct("id", "line") > F.col("first")).select(
                  "length", "id", "line", "before", "after", F.col("first.id").alias("source"),
                  (F.col("line") - F.col("first.line")).alias("distance")))
    same = ["length", "id", "source", "distance"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("line"))
    return (copies.withColumn("island", F.col("line") - place).groupBy(*same, "island")
            .agg(F.min("line").alias("first_line"),
                 (F.max("line") + F.col("length") - 1).alias("last_line"),
                 (F.max("after") - F.min("before")).alias("words"))
            .where(F.col("words") >= min_words).select("id", "first_line", "last_line"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` without the runs of lines that repeat an earlier passage.

    The first copy stays.  A document of which nothing but white space is left was a copy as a
    whole and is dropped; documents without repeated runs are returned unchanged, null and empty
    texts included.  Ids must be unique integers.
    """
    order = Window.partitionBy("id").orderBy("first_line", "last_line")
    before = F.max("last_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_line") > before + 1, F.lit(True)).cast("int")
    joined = (repeated_runs(docs, min_words, id_col, text_col).distinct()
              .withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
              .groupBy("id", "run").agg(F.min("first_line").alias("first_line"),
                                        F.max("last_line").alias("last_line")))
    runs = (joined.groupBy("id").agg(
                F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias("__runs"))
            .withColumnRenamed("id", "__id"))

    def outside_runs(lines: Column) -> Column:
        def between(i: Column) -> Column:
            """The lines after run ``i - 1`` and before run ``i``."""
            first = F.coalesce(F.get("__runs", i - 1)["last_line"] + 1, F.lit(0))
            end = F.coalesce(F.get("__runs", i)["first_line"], F.size(lines))
            return F.slice(lines, first + 1, end - first)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size("__runs")), between))

    kept = F.transform(F.array(F.split(text_col, "\n")), outside_runs)[0]  # splits once
    text = F.when(F.col("__runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return (docs.join(runs, F.col(id_col).cast("bigint") == F.col("__id"), "left")
            .withColumn(text_col, text)
            .where(F.col("__runs").isNull() | F.col(text_col).rlike(r"\S"))
            .select(*docs.columns))
