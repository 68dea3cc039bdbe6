"""Character n-grams as hashed feature numbers, and a linear classifier over them.

Texts are lower-cased and handled a block at a time as arrays of code points, so n-grams are
hashed without a Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 1_000_000


@dataclass(frozen=True)
class Features:
    """Lengths of the n-grams and number of bits of a feature number."""

    orders: tuple[int, ...]
    bits: int

    @property
    def size(self) -> int:
        return 1 << self.bits

    def blocks(self, texts: list[str | None]) -> Iterator[tuple[int, int, list, np.ndarray]]:
        """``(first, end, grams, edges)`` for runs of texts of about ``BLOCK_CHARS`` together.

        ``grams`` has an array per n-gram length: the feature number at each start position.
        ``edges[i]`` is where text ``first + i`` starts.
        """
        first = 0
        while first < len(texts):
            end, size, parts = first, 0, []
            while end < len(texts) and (size < BLOCK_CHARS or end == first):
                parts.append((texts[end] or "").lower())
                size += len(parts[-1])
                end += 1
            codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
            edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
            yield first, end, [self._hashed(codes, n) for n in self.orders], edges
            first = end

    def _hashed(self, codes: np.ndarray, n: int) -> np.ndarray:
        count = max(len(codes) - n + 1, 0)
        h = np.full(count, n, np.uint32)
        for i in range(n):
            h = (h ^ codes[i:i + count]) * np.uint32(0x01000193)
            h ^= h >> np.uint32(15)
        return (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)

    def of_each(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """All feature numbers of each text, repeats included."""
        for first, end, grams, edges in self.blocks(texts):
            for i in range(end - first):
                yield np.concatenate([g[edges[i]:max(edges[i], edges[i + 1] - n + 1)]
                                      for g, n in zip(grams, self.orders)])


def document_counts(docs: DataFrame, features: Features, text_col: str,
                    label_col: str) -> DataFrame:
    """``label, feature, n``: in how many documents of each label a feature occurs.

    Covers every document.  Each task adds up its own documents before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        present = np.zeros(features.size, bool)
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for label, grams in zip(labels, features.of_each(batch.column(0).to_pylist())):
                present[grams] = True
                found = np.flatnonzero(present)
                present[grams] = False
                if label not in totals:
                    totals[label] = np.zeros(features.size, np.int64)
                totals[label][found] += 1
        for label, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(found), pa.string()), pa.array(found.astype(np.int32)),
                 pa.array(total[found])], ["label", "feature", "n"])

    return (docs.select(text_col, F.col(label_col).cast("string"))
            .mapInArrow(count, "label string, feature int, n bigint")
            .groupBy("label", "feature").agg(F.sum("n").alias("n")))


def training_rows(docs: DataFrame, features: Features, text_col: str, label: Column,
                  key: Column, per_label: int,
                  counted: bool = True) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """``(label, feature numbers, counts)`` of about ``per_label`` documents of each label.

    The counts are empty unless ``counted``.

    The documents with the smallest hashes of ``key`` are taken, so the sample is repeatable.
    Its size is bounded whatever the size of ``docs``.
    """
    rows = docs.select(F.col(text_col).alias("text"), label.cast("string").alias("label"),
                       F.pmod(F.xxhash64(key), F.lit(1 << 30)).alias("draw"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    chosen = F.lit(False)
    for name, size in sizes.items():
        chosen = chosen | ((F.col("label") == name)
                           & (F.col("draw") < int(min(1.0, per_label / size) * (1 << 30))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = [], []
            for grams in features.of_each(batch.column(0).to_pylist()):
                found, n = np.unique(grams, return_counts=True)
                ids.append(found.astype("<i4").tobytes())
                counts.append(n.astype("<i4").tobytes() if counted else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array(ids, pa.binary()),
                 pa.array(counts, pa.binary())], ["label", "draw", "ids", "counts"])

    found = (rows.where(chosen).mapInArrow(
        extract, "label string, draw bigint, ids binary, counts binary").collect())
    found.sort(key=lambda r: (r["draw"], r["label"], bytes(r["ids"])))
    return [(r["label"], np.frombuffer(r["ids"], "<i4"), np.frombuffer(r["counts"], "<i4"))
            for r in found]


def fit_ftrl(rows: list[tuple[int, np.ndarray, np.ndarray]], size: int, classes: int, *,
             scale: np.ndarray, rate: float, l1: float, l2: float, passes: int) -> np.ndarray:
    """Weights (features by classes) of multinomial logistic regression.

    Follow-the-regularised-leader with one learning rate per weight; ``l1`` keeps the weights
    sparse and ``l2`` small.  ``rows`` are ``(class, feature numbers, amounts)``; an amount, which
    may be one number for all features, is multiplied by the ``scale`` of its feature.
    """
    pull, seen = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0)

    for _ in range(passes):
        for target, ids, amounts in rows:
            values = amounts * scale[ids]
            z, n = pull[ids], seen[ids]
            w = weights(z, n)
            p = softmax(values @ w)
            p[target] -= 1
            g = values[:, None] * p
            more = n + g * g
            pull[ids] = z + g - (np.sqrt(more) - np.sqrt(n)) / rate * w
            seen[ids] = more
    return weights(pull, seen)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def best_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the logits under which the true classes are likeliest."""
    if not len(logits):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(targets)), targets] + 1e-12).mean()
            for t in tried]
    return float(tried[int(np.argmin(loss))])
