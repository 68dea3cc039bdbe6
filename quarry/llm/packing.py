"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are tokenised and, where longer than a sequence, cut into pieces.  Then packing runs
in rounds over the lengths, longest first.  In a round all pieces of one length are matched at
once with the tightest gaps that hold them (the successor of that length among the sorted
gaps); pieces that want the same gap are told apart by their rank within the length, the gaps
shrink, and the rest opens new sequences.

Pieces of equal length are interchangeable, and so are gaps of equal size.  The rounds
therefore run on counts per length, a table no longer than a sequence however many documents
there are, and give ranges of ranks.  Spark ranks the pieces and looks up their places.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How byte-level vocabularies split text before merging bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The splitting pattern fails on much longer runs of white space than this; texts with such a run
#: take a slower encoder.
LONG_BLANKS = 100_000
PIECES = ("id {id}, piece int, start bigint, length bigint, ids binary, part int, "
          "rank_in_part bigint")


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def byte_level_encoder(tokenizer_json: str):
    """Function from text to token ids (numpy) for a byte-level BPE tokenizer file.

    The vocabulary is numbered in merge order, so it can be used as merge ranks directly.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = _byte_of_char()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                              special_tokens=special)
    blanks = re.compile(r"\s{%d}" % LONG_BLANKS)

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONG_BLANKS and blanks.search(text):
            plain = Tokenizer.from_str(tokenizer_json)
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)
        return coder.encode_to_numpy(text, allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every document: at most ``capacity`` ids each, the first the shorter one.

    Every document ends with ``end_id``, so a null or empty text is a piece of one token.
    ``part`` and ``rank_in_part`` number the pieces of each length within their task.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = byte_level_encoder(tokenizer_json), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                out = [[] for _ in range(6)]
                owner = []
                for row, text in enumerate(rows.column(1).to_pylist()):
                    ids = np.append(encode(text or ""), end_id).astype("<u4")
                    first = len(ids) % capacity or capacity
                    edges = [0, *range(first, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        owner.append(row)
                        for column, value in zip(out, (piece, a, b - a, ids[a:b].tobytes(),
                                                       part, seen[b - a])):
                            column.append(value)
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner, pa.int64())),
                     *(pa.array(c, t) for c, t in zip(out, (
                         pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(),
                         pa.int64())))],
                    ["id", "piece", "start", "length", "ids", "part", "rank_in_part"])

    return (docs.select(id_col, text_col).mapInArrow(cut, PIECES.format(id=id_type))
            .withColumnRenamed("id", id_col))


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Rows are ``(length, first_rank, end_rank, first_sequence, offset)``: the pieces with these
    ranks go, one each, to consecutive sequences from ``first_sequence`` on.
    """
    plan, gaps, opened = [], [[] for _ in range(capacity + 1)], 0
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        gap = length
        while rank < end and gap <= capacity:
            if not gaps[gap]:
                gap += 1
                continue
            first, n = gaps[gap].pop()
            used = min(n, end - rank)
            plan.append((length, rank, rank + used, first, capacity - gap))
            gaps[gap - length].append((first, used))
            if used < n:
                gaps[gap].append((first + used, n - used))
            rank += used
            if gap - length >= length:
                gap -= length
        each = capacity // length
        full, rest = divmod(end - rank, each)
        for k in range(each if full else 0):
            plan.append((length, rank, rank + full, opened, k * length))
            rank += full
        for k in range(rest):
            plan.append((length, rank, rank + 1, opened + full, k * length))
            rank += 1
        if full:
            gaps[capacity - each * length].append((opened, full))
        if rest:
            gaps[capacity - rest * length].append((opened + full, 1))
        opened += full + (rest > 0)
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    ``pieces`` needs ``length`` (1 to ``capacity``), ``part`` and ``rank_in_part`` as
    ``token_pieces`` numbers them, and must be stored: its rows are read twice.  Each sequence
    is filled without holes from offset 0.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    first = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0))
                            .alias("part_rank"))
    counts = {r["length"]: r["n"]
              for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), (
        "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, "
        "offset bigint"))
    rank = F.col("part_rank") + F.col("rank_in_part")
    return (pieces.join(first, ["length", "part"]).withColumn("rank", rank)
            .join(F.broadcast(plan), "length")
            .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.col("rank")
                        - F.col("first_rank"))
            .drop("part", "rank_in_part", "part_rank", "rank", "first_rank", "end_rank",
                  "first_sequence"))
