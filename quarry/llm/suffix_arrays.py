"""Repeated byte strings across a whole corpus, found with suffix arrays.

A string of ``LENGTH`` bytes that occurs twice contains the same anchor both times: the 64-byte
window with the smallest hash.  Anchors that occur once are done with, which leaves little of a
corpus.  For the others, the bytes around them are compared.  Occurrences whose surroundings
are equal are repeated as a whole.  One of each, and all that differ, go to the shard of their
anchor, so equal strings always meet in one shard.  Anchors with more text around them than a
shard should hold are left out there: the strings around them are counted by their hashes.

A shard builds the suffix array of its bytes in the manner of Larsson and Sadakane: suffixes are
sorted by their first eight bytes, and the groups that are still tied are refined by the ranks
of the suffixes further on, doubling the depth, until strings of the full length are told apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.core import stored
from quarry.llm.shared import possibly_listed
from quarry.llm.textbytes import mix, utf8_blocks

LENGTH = 200
ANCHOR = 64
#: Bytes whose anchors are looked for at a time; each takes some 50 bytes of memory.
BLOCK_BYTES = 400_000
#: Anchors and bytes that one task compares at a time, on average.
ANCHORS_PER_TASK = 150_000
SHARD_BYTES = 250_000
#: An anchor is left out of the shards if this part of a shard would be its own.
CROWDED = 4
#: Stretches of text that are cut out or hashed at a time.
STRETCHES = 1_000
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
FACTOR = 0x9E3779B97F4A7C15
RANGES = "id bigint, first int, end int"


class PrefixHash:
    """Hashes of any stretch of ``data`` from running sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data), FACTOR, np.uint64)
        self.inverse = np.full(len(data) + 1, pow(FACTOR, -1, 1 << 64), np.uint64)
        self.inverse[0] = 1
        np.cumprod(self.inverse, out=self.inverse)
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers, out=self.sums[1:])

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.inverse[first])


def find_anchors(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of a block of texts: row, position in the row, anchor hash, hash of the surroundings."""
    width = LENGTH - ANCHOR + 1
    starts = np.flatnonzero(np.repeat(edges[1:], np.diff(edges)) - np.arange(len(data)) >= LENGTH)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    hashes = PrefixHash(data)
    at = np.arange(len(data) - ANCHOR + 1)
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    least = ((hashes.of(at, at + ANCHOR) >> bits) << bits) | at.astype(np.uint64)
    size = 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[starts], least[starts + width - size])
    chosen = np.unique(least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(edges, chosen, "right") - 1
    first, end = surroundings(chosen, edges[row], edges[row + 1])
    around = mix(hashes.of(first, end) + (end - first).astype(np.uint64)
                 + ((chosen - first).astype(np.uint64) << np.uint64(32)))
    return row, chosen - edges[row], hashes.of(chosen, chosen + ANCHOR), around


def surroundings(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bounds of all strings of ``LENGTH`` bytes around the anchor at ``at``."""
    return np.maximum(at - (LENGTH - ANCHOR), low), np.minimum(at + LENGTH, high)


def _deal(columns: list[np.ndarray], by: np.ndarray, tasks: int) -> pa.RecordBatch:
    """One row per receiving task with its share of every column.

    Anchors have the smallest hashes of their surroundings, so these are scrambled once more:
    dealt as they are, nearly all would go to the first task.
    """
    task = ((mix(by) >> np.uint64(32)) * np.uint64(tasks)) >> np.uint64(32)
    order = np.argsort(task, kind="stable")
    task = task[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(task, prepend=-1) != 0)
    ends = np.append(starts[1:], len(task))
    packed = [c[order] for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(task[starts].astype(np.int32)),
         *(pa.array([c[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
           for c in packed)], ["task", "ids", "places", "lengths", "anchors", "around"])


def _shared_anchors(docs: DataFrame, tasks: int) -> DataFrame:
    """Anchors that occur more than once.

    ``anchor`` is null where equal surroundings repeat the whole stretch ``first`` to ``end``;
    otherwise the stretch is still to be compared with the others of its anchor.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, edges in utf8_blocks(batch.column(1), BLOCK_BYTES):
                row, place, anchor, around = find_anchors(data, edges)
                lengths = np.diff(edges)[row].astype(np.int32)
                gathered.append((ids[first + row], place.astype(np.int32), lengths, anchor,
                                 around))
                size += len(row)
                if size > ANCHORS_PER_TASK:
                    columns = [np.concatenate(c) for c in zip(*gathered)]
                    yield _deal(columns, columns[3], tasks)
                    gathered, size = [], 0
        if size:
            columns = [np.concatenate(c) for c in zip(*gathered)]
            yield _deal(columns, columns[3], tasks)

    def match(table: pa.Table) -> pa.Table:
        ids, places, lengths, anchor, around = (
            np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (
                ("ids", np.int64), ("places", np.int32), ("lengths", np.int32),
                ("anchors", np.uint64), ("around", np.uint64)))
        order = np.lexsort((places, ids, around, anchor))
        ids, places, lengths, anchor, around = (
            c[order] for c in (ids, places, lengths, anchor, around))
        new_anchor = np.diff(anchor, prepend=~anchor[:1]) != 0
        new_around = new_anchor | (np.diff(around, prepend=~around[:1]) != 0)
        group = np.cumsum(new_around) - 1
        equal = np.bincount(group)[group]
        kinds = np.bincount((np.cumsum(new_anchor) - 1)[new_around])[np.cumsum(new_anchor) - 1]
        first, end = surroundings(places, np.zeros_like(places), lengths)
        whole, open_ = equal > 1, new_around & (kinds > 1)
        none = np.zeros(int(whole.sum()), bool)
        return pa.table({
            "id": np.concatenate([ids[whole], ids[open_]]),
            "first": np.concatenate([first[whole], first[open_]]).astype(np.int32),
            "end": np.concatenate([end[whole], end[open_]]).astype(np.int32),
            "anchor": pa.array(np.concatenate([anchor[whole], anchor[open_]]).view(np.int64),
                               mask=np.concatenate([~none, np.zeros(int(open_.sum()), bool)]))})

    kinds = "task int, ids binary, places binary, lengths binary, anchors binary, around binary"
    return (docs.mapInArrow(anchors, kinds).groupBy("task")
            .applyInArrow(match, RANGES + ", anchor bigint"))


def _refined(rank: np.ndarray, further: np.ndarray, tied: np.ndarray,
             shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks after the suffixes in ``tied`` are ordered by ``further`` at ``shift`` bytes on.

    A rank is the place of the first suffix of its group in the suffix array.
    """
    at = tied + shift
    key = np.where(at < len(further), further[np.minimum(at, len(further) - 1)], -1)
    order = np.argsort(rank[tied] * (len(rank) + 1) + key + 1)
    tied, key = tied[order], key[order]
    old = rank[tied]
    first = np.diff(old, prepend=-1) != 0
    new = first | (np.diff(key, prepend=-2) != 0)
    place = np.arange(len(tied))
    start_old = np.maximum.accumulate(np.where(first, place, 0))
    start_new = np.maximum.accumulate(np.where(new, place, 0))
    out = rank.copy()
    out[tied] = old + start_new - start_old
    sizes = np.diff(np.flatnonzero(new), append=len(tied))
    return out, tied[np.repeat(sizes > 1, sizes)]


def tied_suffixes(data: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of suffixes by their first ``LENGTH`` bytes, and those that are not alone.

    Only the suffixes marked in ``whole`` are told apart to the full depth.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:i + len(data)]
    order = np.argsort(words)
    new = np.diff(words[order], prepend=~words[order[:1]]) != 0
    place = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    rank = np.empty(len(data), np.int64)
    rank[order] = place
    sizes = np.diff(np.flatnonzero(new), append=len(data))
    tied, depth, ranks = order[np.repeat(sizes > 1, sizes)], 8, {8: rank}
    while depth * 2 <= LENGTH:
        if depth * 4 > LENGTH:  # no later step looks up ranks of this depth further on
            tied = tied[whole[tied]]
        rank, tied = _refined(rank, rank, tied, depth)
        depth *= 2
        ranks[depth] = rank
    for step in sorted(ranks, reverse=True)[1:]:
        while depth + step <= LENGTH:
            rank, tied = _refined(rank, ranks[step], tied, depth)
            depth += step
    return rank, tied


def repeated_starts(data: np.ndarray, left: np.ndarray, where: np.ndarray) -> np.ndarray:
    """Starts of strings of ``LENGTH`` bytes that occur at two different places.

    ``left`` is how many bytes remain from each position to the end of its stretch, and
    ``where`` identifies a position in the corpus: stretches of one text may overlap.
    """
    rank, tied = tied_suffixes(data, left >= LENGTH)
    tied = tied[np.argsort(rank[tied])]
    starts = np.flatnonzero(np.diff(rank[tied], prepend=-1) != 0)
    if not len(starts):
        return starts
    low, high = (f.reduceat(where[tied], starts) for f in (np.minimum, np.maximum))
    return np.sort(tied[np.repeat(low != high, np.diff(starts, append=len(tied)))])


def cut_out(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The stretches ``wanted`` of each text, ``STRETCHES`` at a time.

    Stretches overlap, so together they may be several times as long as the texts.
    """
    ids, texts, wanted = batch.columns
    first, end, anchor = wanted.flatten().flatten()
    row = pc.list_parent_indices(wanted).to_numpy()
    for _, _, data, edges in utf8_blocks(texts, batch.nbytes):  # a single block
        low, high = (np.minimum(edges[row] + x.to_numpy(), edges[row + 1]) for x in (first, end))
        for i in range(0, len(row), STRETCHES):
            part = slice(i, i + STRETCHES)
            lengths = high[part] - low[part]
            edge = np.concatenate([[0], np.cumsum(lengths)])
            at = np.repeat(low[part] - edge[:-1], lengths)
            pieces = pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, pa.py_buffer(edge.astype(np.int32)),
                                            pa.py_buffer(data[at + np.arange(edge[-1])])])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row[part])), first[part], anchor[part], pieces],
                ["id", "first", "anchor", "piece"])


def _pieces(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    """The bytes of each stretch, with its document, place and anchor."""
    wanted = stretches.groupBy("id").agg(
        F.collect_list(F.struct("first", "end", "anchor")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cut_out(batch)

    texts = possibly_listed(texts, stretches).where("listed")
    return (texts.join(wanted, "id").select("id", F.col("text").cast("binary"), "wanted")
            .mapInArrow(cut, "id bigint, first int, anchor bigint, piece binary"))


def _joined(pieces: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """All bytes in a row; per byte its piece, its place in the text and the bytes left."""
    [(_, _, data, edges)] = utf8_blocks(pieces["piece"], pieces.nbytes)
    lengths, at = np.diff(edges), np.arange(len(data))
    piece = np.repeat(np.arange(len(lengths)), lengths)
    place = at - (edges[:-1] - pieces["first"].to_numpy())[piece]
    return data, piece, place, edges[1:][piece] - at


def _compared(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    """Repeated ranges among stretches that share an anchor but differ around it."""
    size = F.sum(F.col("end") - F.col("first"))
    crowded = stored(stretches.groupBy("anchor").agg(size.alias("size"))
                     .where(F.col("size") > SHARD_BYTES // CROWDED).select("anchor"), "crowded-anchors")
    few = stretches.join(crowded, "anchor", "left_anti")
    shards = max(1, math.ceil(few.agg(F.coalesce(size, F.lit(0))).first()[0] / SHARD_BYTES))

    def compare(table: pa.Table) -> pa.Table:
        [shard] = table.combine_chunks().to_batches()
        ids = shard["id"].to_numpy()
        data, piece, place, left = _joined(shard)
        where = mix(mix(ids.view(np.uint64))[piece] + place.astype(np.uint64))
        found = repeated_starts(data, left, where)
        new = (np.diff(found, prepend=-2) != 1) | (np.diff(piece[found], prepend=-1) != 0)
        last = np.append(new[1:], True)[:len(new)]
        return pa.table({"id": ids[piece[found[new]]], "first": place[found[new]].astype(np.int32),
                         "end": (place[found[last]] + LENGTH).astype(np.int32)})

    ranges = (_pieces(few, texts)
              .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
              .groupBy("shard").applyInArrow(lambda t: compare(t.drop(["shard"])), RANGES))
    if crowded.isEmpty():
        return ranges
    many = stretches.join(crowded, "anchor", "left_semi")
    return ranges.unionByName(_counted(stored(_pieces(many, texts), "crowded-pieces")))


def _counted(pieces: DataFrame) -> DataFrame:
    """Repeated ranges among ``pieces``, from counts of all their strings of ``LENGTH`` bytes.

    No task needs all pieces of an anchor.  Strings are equal if both their anchors and their
    own hashes are.  Strings that start less than ``LENGTH`` bytes apart overlap, so the first and the
    last of every ``LENGTH`` places bound what all of them cover.
    """
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, STRETCHES) for b in batches
                     for i in range(0, b.num_rows, STRETCHES)):
            data, piece, place, left = _joined(part)
            at = np.flatnonzero(left >= LENGTH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["anchor"].to_numpy()[piece[at]]),
                 pa.array(PrefixHash(data).of(at, at + LENGTH).view(np.int64)),
                 pa.array(part["id"].to_numpy()[piece[at]]),
                 pa.array(place[at].astype(np.int32))], ["anchor", "string", "id", "place"])

    every = pieces.mapInArrow(strings, "anchor bigint, string bigint, id bigint, place int")
    where = F.xxhash64("id", "place")
    repeated = stored(every.groupBy("anchor", "string")
                      .agg(F.min(where).alias("low"), F.max(where).alias("high"))
                      .where("low != high").select("anchor", "string"), "repeated-strings")
    near = F.floor(F.col("place") / LENGTH)
    return (every.join(repeated, ["anchor", "string"])
            .groupBy("id", near.alias("near")).agg(F.min("place").alias("first"),
                                                   (F.max("place") + LENGTH).cast("int").alias("end"))
            .drop("near"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, spans, kept`` per document.

    ``spans`` are the maximal runs of bytes (start, exclusive end) covered by strings of
    ``LENGTH`` bytes that also start anywhere else, in the same document included; ``kept`` is
    what remains.  Texts are taken as UTF-8; null counts as empty.  Matches never cross
    documents, and overlapping repeats count.  Ids must be unique integers.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = max(1, math.ceil(size * 2 / (LENGTH - ANCHOR + 2) / ANCHORS_PER_TASK))
    shared = stored(_shared_anchors(texts, tasks), "shared-anchors")
    ranges = stored(shared.where("anchor is null").where(F.col("end") - F.col("first") >= LENGTH)
              .select("id", "first", "end")
              .unionByName(_compared(shared.where("anchor is not null"), texts)), "ranges")
    covered = ranges.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("first", "end"))).alias("ranges"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                runs: list[list[int]] = []
                for r in ranges or ():
                    if runs and r["first"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], r["end"])
                    else:
                        runs.append([r["first"], r["end"]])
                edges = [0, *(e for run in runs for e in run), len(text)]
                kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
                spans.append([{"start": a, "end": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in batch.column(1).to_pylist()],
                                           pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()),
                                                     ("end", pa.int32())]))),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    text, spans = F.col("text").cast("binary"), "array<struct<start:int,end:int>>"
    sorted_out = possibly_listed(texts, ranges)
    whole = sorted_out.where("not listed").select(
        "id", F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.array().cast(spans).alias("spans"), text.alias("kept"))
    cut = (sorted_out.where("listed").join(covered, "id", "left").select("id", text, "ranges")
           .mapInArrow(keep, f"id bigint, n_bytes bigint, spans {spans}, kept binary"))
    return whole.unionByName(cut).withColumnRenamed("id", id_col)
