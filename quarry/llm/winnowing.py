"""Benchmark passages in training documents, found by winnowed fingerprints.

A window is ``WINDOW`` words in a row.  Its fingerprint is the smallest hash of all runs of
``GRAM`` words in it, so equal windows have equal fingerprints and most neighbouring windows
share theirs.  Documents are read once: a bitmap of the benchmark's fingerprints, bounded in size,
tells which windows are worth a closer look.  These are joined with the benchmark's windows on
the fingerprint and on a hash of all their words, and overlapping hits extend each other.

An item with fewer words than a window is a window of its own length.  Its fingerprint is the
hash of all its words.

A window that many items share is one row of the join, and items with the same windows in a
document form one group, so neither frequent passages nor frequent templates are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.core import stored
from quarry.llm.textbytes import mix, utf8_blocks

WINDOW = 10
GRAM = 5
#: Bits of the bitmap for each fingerprint, and the most bits it ever has (16 MB).
BITS_PER_PRINT = 16
MOST_BITS = 1 << 27

#: Code of every byte, A-Z as a-z; bytes that separate words have none.
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
IN_WORD = np.isin(_LOWER, [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def word_codes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of a block of texts, and the text that it belongs to."""
    at = np.flatnonzero(IN_WORD[data])
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.searchsorted(edges, at, "right") - 1
    begins = (np.diff(at, prepend=-2) > 1) | (np.diff(owner, prepend=-1) > 0)
    starts = np.flatnonzero(begins)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    factors = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    return mix(np.add.reduceat(CODES[data[at]] * factors[place], starts)), owner[starts]


def _joined(codes: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """Hash of ``words`` words from each of ``starts``."""
    out = np.full(len(starts), words, np.uint64)
    for i in range(words):
        out = mix(out * np.uint64(3) + codes[starts + i])
    return out


def windows(codes: np.ndarray, owner: np.ndarray, words: int,
            bitmap: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of the windows of ``words`` words, none across texts.

    With a ``bitmap``, windows are left out whose fingerprint it does not hold.
    """
    gram = GRAM if words == WINDOW else words
    grams = np.arange(max(len(codes) - gram + 1, 0))
    hashes = _joined(codes, grams, gram)
    starts = np.arange(max(len(codes) - words + 1, 0))
    starts = starts[owner[starts] == owner[starts + words - 1]]
    prints = hashes[starts]
    for i in range(1, words - gram + 1):
        prints = np.minimum(prints, hashes[starts + i])
    if bitmap is not None:
        known = in_bitmap(bitmap, prints)
        starts, prints = starts[known], prints[known]
    return starts, prints, _joined(codes, starts, words)


def in_bitmap(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    bit = prints & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


COLUMNS = {"id": pa.string(), "words": pa.int32(), "at": pa.int64(), "print": pa.int64(),
           "code": pa.int64()}


def _windows(texts: DataFrame, id_col: str, text_col: str, lengths: list[int],
             bitmap: np.ndarray | None) -> DataFrame:
    """The windows of all texts, and a row per text with ``words`` 0 and its word count as ``at``.

    Without a bitmap (for benchmark items), a text shorter than a window is one window.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, end, data, edges in utf8_blocks(batch.column(1)):
                codes, owner = word_codes(data, edges)
                count = np.bincount(owner, minlength=end - first)
                before = np.cumsum(count) - count
                zeros = np.zeros(end - first, np.int64)
                yield made(ids, np.arange(first, end), 0, count, zeros, zeros)
                for words in lengths:
                    used = codes, owner
                    if bitmap is None and words < WINDOW:
                        short = count[owner] == words
                        used = codes[short], owner[short]
                    starts, prints, whole = windows(*used, words, bitmap)
                    text = used[1][starts]
                    at = starts - before[text] if used[0] is codes else np.zeros_like(starts)
                    yield made(ids, first + text, words, at, prints, whole)

    def made(ids: pa.Array, rows: np.ndarray, words: int, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows)), pa.array(np.full(len(rows), words, np.int32)),
             *[pa.array(c.view(np.int64)) for c in columns]], list(COLUMNS))

    return texts.select(F.col(id_col).cast("string"), F.col(text_col)).mapInArrow(
        scan, "id string, words int, at bigint, print bigint, code bigint")


def _bitmap(prints: DataFrame) -> np.ndarray:
    """The fingerprints folded into a bitmap of bounded size."""
    distinct = prints.select("print").distinct()
    size = 1 << max(12, min(MOST_BITS, distinct.count() * BITS_PER_PRINT).bit_length())
    size = min(size, MOST_BITS)
    slot = F.col("print").bitwiseAND(F.lit(size - 1))
    bits = (distinct.groupBy(F.shiftright(slot, 6).alias("slot"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(print & 63 AS int))")).alias("bits"))
            .toPandas())
    bitmap = np.zeros(size // 64, np.uint64)
    bitmap[bits["slot"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_hit, items``: benchmark passages in each document.

    Words are runs of ASCII letters (A-Z count as a-z), digits and non-ASCII characters.
    ``n_hit`` counts the words of a document that lie in an occurrence of some item's window, and
    ``items`` lists these items' ids as sorted strings.

    Null and empty texts have no words; an item without words matches nothing, and one without an id
    marks words but is not listed.  Rows with the same document id count as one document and should
    hold the same text; rows with the same item id are one item.  Other columns are ignored.
    """
    item_windows = stored(
        _windows(items, item_col, text_col, [*range(1, WINDOW + 1)], None).where("words > 0")
        .select("id", "words", "print", "code").distinct(), "benchmark-windows")
    lengths = sorted(r[0] for r in item_windows.select("words").distinct().collect())
    found = stored(_windows(docs, id_col, text_col, lengths, _bitmap(item_windows)),
                   "document-windows")

    # Windows of the same items belong to one group, which then stands for these items.
    key = ["words", "print", "code"]
    grouped = stored(item_windows.groupBy(*key).agg(F.xxhash64(
        F.count("id"), F.bit_xor(F.xxhash64("id")),
        F.bit_xor(F.xxhash64(F.lit(1), F.col("id")))).alias("group")), "window-groups")
    chosen = grouped.groupBy("group").agg(F.min(F.struct(*key)).alias("w")).select("group", "w.*")
    members = chosen.join(item_windows, key).select("group", F.col("id").alias("item"))

    hits = stored(found.where("words > 0").join(grouped, key)
                  .select("id", "at", (F.col("at") + F.col("words")).alias("end"), "group"),
                  "window-hits")
    earlier = Window.partitionBy("id").orderBy("at", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("at", F.max("end").over(earlier))
    marked = hits.select("id", "group", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy(
        "id").agg(F.sum("fresh").alias("n_hit"),
                  F.sort_array(F.collect_set("group")).alias("groups"))
    marked = stored(marked.withColumn("lists", F.sha2(F.array_join("groups", ","), 256)),
                    "marked-documents")
    lists = (marked.groupBy("lists").agg(F.first("groups").alias("groups"))
             .select("lists", F.explode("groups").alias("group")).join(members, "group")
             .groupBy("lists").agg(F.sort_array(F.collect_set("item")).alias("items")))

    counts = found.where("words = 0").groupBy("id").agg(F.max("at").alias("n_words"))
    hit = marked.join(lists, "lists").select("id", "n_hit", "items")
    known = docs.schema[id_col].dataType
    return (counts.join(hit, counts["id"].eqNullSafe(hit["id"]), "left")
            .select(counts["id"].cast(known).alias(id_col), "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
