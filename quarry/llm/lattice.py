"""Near-duplicate embeddings by hashing to points of the E8 lattice.

A random projection sends a vector to a few groups of eight numbers, and each group is decoded
to the nearest point of the E8 lattice.  Vectors that are close fall on the same points often,
so the points name a bucket.  Every vector also enters the buckets of the neighbouring points
it is next closest to, and several tables with projections of their own make up for the
boundaries that remain.  Vectors that share a bucket are compared by exact cosine.  Close vectors
share many buckets, so of the buckets that hold the same vectors only one is compared.

Large buckets are divided into blocks, and every two blocks are compared, so a dense topic loses
no links.  Within each connected group all vectors then meet in the same way, so that links are
counted exactly without listing pairs.  Of equal vectors only one takes part, with their number
as its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.core import stored
from quarry.operators.graph import connected_components

TABLES = 16
GROUPS = 3  # groups of eight numbers per table
SCALE = 4.0  # lattice cells per unit of length, roughly
BLOCK = 1500
#: Vectors that one call compares, on average; most buckets hold only two or three.
VECTORS_PER_CALL = 500
SEED = 20


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    r = np.rint(x)
    odd = np.flatnonzero(r.sum(axis=1) % 2)
    off = (x - r)[odd]
    worst = np.abs(off).argmax(axis=1)
    r[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return r


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, doubled to whole numbers, and a neighbouring one.

    E8 is the whole-number points of even sum together with the same points moved by a half;
    the best point of each half is tried.
    """
    a, b = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    first = (((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None]
    return (np.where(first, a, b) * 2).astype(np.int64), (np.where(first, b, a) * 2).astype(np.int64)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers of unit vectors: one row per table and choice of points."""
    rng, out = np.random.default_rng(SEED), []
    size = max(vectors.shape[1], 8 * GROUPS)
    padded = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for _ in range(TABLES):
        turned = padded @ np.linalg.qr(rng.normal(size=(size, 8 * GROUPS)))[0]
        turned *= SCALE * np.sqrt(size / 64)
        mixers = rng.integers(1, 1 << 62, (GROUPS, 8)) | 1
        keys = [np.full(len(vectors), rng.integers(1 << 62), np.int64)]
        for g in range(GROUPS):
            points = [p @ mixers[g] for p in lattice_points(turned[:, 8 * g:8 * g + 8])]
            keys = [(k ^ (k >> 29)) * 0x2545F4914F6CDD1D + p for k in keys for p in points]
        out.extend(keys)
    return np.array(out)


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    length = len(vectors[0])
    flat = pc.list_flatten(vectors.cast(pa.list_(pa.float64(), length)))
    x = flat.to_numpy().reshape(-1, length)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _star_links(ids: np.ndarray, x: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that connect the same vectors of a bucket as all of its links do."""
    linked = x @ x.T >= least
    fresh, found = np.ones(len(ids), bool), []
    for seed in range(len(ids)):
        reached = [seed] if fresh[seed] else []
        fresh[seed] = False
        while reached:
            a = reached.pop()
            near = np.flatnonzero(linked[a] & fresh)
            fresh[near] = False
            reached.extend(near)
            found.extend((ids[b], ids[a]) for b in near)
    return found


def _bucket_links(table: pa.Table, least: float) -> pa.Table:
    """The star links of every bucket (or two parts of one) in ``table``."""
    keys = ["bucket", "low", "high"]
    table = table.sort_by([(key, "ascending") for key in keys])
    ids, x = table["id"].to_numpy(), _matrix(table["vector"])
    changes = np.any([np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0)
    edges = [0, *(np.flatnonzero(changes) + 1), len(ids)]
    found = [link for a, b in zip(edges, edges[1:]) for link in _star_links(ids[a:b], x[a:b], least)]
    return pa.table({"src": pa.array([a for a, _ in found], pa.int64()),
                     "dst": pa.array([b for _, b in found], pa.int64())})


def _link_counts(table: pa.Table, least: float) -> pa.Table:
    """Links between the two blocks of a task (or inside its only one), per vector."""
    ids, block, copies = (table[c].to_numpy() for c in ("id", "block", "copies"))
    low, high = block == table["low"][0].as_py(), block == table["high"][0].as_py()
    x, count = _matrix(table["vector"]), np.zeros(len(ids), np.int64)
    linked = x[low] @ x[high].T >= least
    if (low == high).all():
        np.fill_diagonal(linked, False)
        count += linked @ copies
    else:
        count[low], count[high] = linked @ copies[high], copies[low] @ linked
    return pa.table({"id": ids, "n": count})


def similar_vectors(embeddings: DataFrame, least: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``id_col, n_links, component_id, kept`` per vector.

    Vectors are linked when their cosine is at least ``least``.  ``component_id`` is the
    smallest id reachable by links; ``kept`` marks the vectors with that id.  A vector that is
    null, empty or zero, or that has null or non-finite components, is linked with nothing.
    Ids must be unique integers, and all vectors of one length.
    """
    every = embeddings.select(F.col(id_col).cast("bigint").alias("id"),
                              F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = every.where(F.exists("vector", lambda v: v != 0) & ~bad)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = buckets(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(batch.column(0).to_numpy(), len(keys))),
                 pa.array(keys.ravel())], ["id", "bucket"])

    keyed = usable.select("id", F.xxhash64("vector").alias("key"),
                          F.xxhash64(F.lit(SEED), "vector").alias("check"))
    repeated = (keyed.groupBy("key", "check").agg(F.min("id").alias("first"),
                                                  F.count("*").alias("copies"))
                .where("copies > 1"))
    equal = stored(keyed.join(repeated, ["key", "check"]).select("id", "first", "copies"),
                   "equal-vectors")
    single = usable.join(equal.where("id != first"), "id", "left_anti")

    placed = stored(single.mapInArrow(place, "id bigint, bucket bigint"), "buckets")
    size = F.count("*").over(Window.partitionBy("bucket"))
    shared = stored(placed.withColumn("size", size).where("size > 1")
                    .withColumn("parts", F.ceil(F.col("size") / BLOCK)), "shared-buckets")
    # Sums tell sets of vectors apart also where an id is repeated.
    code = F.xxhash64("id")
    different = (shared.groupBy("bucket", "size")
                 .agg(F.min("id").alias("first"), F.sum(F.shiftrightunsigned(code, 32)).alias("high"),
                      F.sum(code.bitwiseAND(0xFFFFFFFF)).alias("low"))
                 .groupBy("size", "first", "high", "low").agg(F.min("bucket").alias("bucket")))
    rows = shared.agg(F.sum(F.greatest(F.col("parts") - 1, F.lit(1)))).first()[0] or 0
    calls = math.ceil(rows / VECTORS_PER_CALL) or 1
    # A bucket of one part meets itself; the parts of others meet in pairs.
    members = (shared.join(different, "bucket", "left_semi").join(usable, "id")
               .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .where("parts = 1 OR part != other")
               .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))
    call = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(calls))
    links = stored(members.select("bucket", "low", "high", "id", "vector")
                   .groupBy(call.alias("call"))
                   .applyInArrow(lambda t: _bucket_links(t, least), "src bigint, dst bigint")
                   .distinct(), "vector-links")
    groups = stored(connected_components(links.select(F.col("src").alias("id")), links), "groups")

    last = groups.groupBy("component").agg(
        F.floor((F.count("*") - 1) / BLOCK).cast("int").alias("last"))
    weights = equal.where("id = first").select("id", "copies")
    blocks = (groups.join(last, "component").join(weights, "id", "left")
              .withColumns({"block": F.pmod(F.xxhash64("id"), F.col("last") + 1).cast("int"),
                            "copies": F.coalesce("copies", F.lit(1))}))
    numbers = F.explode(F.sequence(F.lit(0), "last"))
    pairs = (blocks.select("id", "component", "copies", "block", numbers.alias("other"))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    counts = (pairs.join(usable, "id")
              .select("component", "low", "high", "id", "copies", "block", "vector")
              .groupBy("component", "low", "high")
              .applyInArrow(lambda t: _link_counts(t, least), "id bigint, n bigint")
              .groupBy("id").agg(F.sum("n").alias("n_links")))
    found = groups.join(counts, "id").withColumnRenamed("id", "first")
    component = F.coalesce("component", "first")
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return (every.select("id").join(equal, "id", "left")
            .withColumn("first", F.coalesce("first", "id")).join(found, "first", "left")
            .select(F.col("id").alias(id_col), n_links.alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
