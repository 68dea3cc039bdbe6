"""A dataset manifest: Merkle trees over record digests, one per part and one over all parts.

A level of a tree is the text of its digests one after the other, 64 characters each, so the
children of a parent and the siblings of a node are substrings at known places.  Records are
numbered within their part and cut into aligned blocks of ``BLOCK``.  A block keeps all its levels
in one row; its topmost digest is a node of the next, much smaller tree, which is treated alike.
No task sees more than a block, however large a part is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.core import stored

ARITY = 3
LEVELS = 6
BLOCK = ARITY ** LEVELS
DIGEST_CHARS = 64


def record_digest(*values: Column) -> Column:
    """SHA-256 over values, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(rows: DataFrame) -> DataFrame:
    """Number the rows of every ``tree`` from 0 by ``rank`` and digest; ``size`` counts them."""
    tasks = stored(rows.repartitionByRange("tree", "rank", "digest")
                   .sortWithinPartitions("tree", "rank", "digest")
                   .select("*", F.spark_partition_id().alias("task"),
                           F.monotonically_increasing_id().alias("number")), "ordered-leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (tasks.groupBy("tree", "task")
              .agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("tree", "task", F.sum("n").over(tree).alias("size"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
                      .alias("shift")))
    return tasks.join(starts, ["tree", "task"]).select(
        "tree", (F.col("number") + F.col("shift")).alias("place"), "size", "digest", "row")


def _parents(level: Column) -> Column:
    width = ARITY * DIGEST_CHARS
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(
        F.substr(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _climb(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` with its levels, the path above it and the tree's top."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    narrower = F.filter(F.array(*[F.lit(ARITY ** k) for k in range(LEVELS)]),
                        lambda n: n < F.col("size"))
    bottom = F.array_join(F.col("nodes.digest"), "").cast("binary")
    blocks = stored(
        nodes.groupBy("tree", "size", block)
        .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
        .withColumn("levels", F.aggregate(narrower, F.array(bottom), lambda done, _: F.concat(
            done, F.array(_parents(F.element_at(done, -1)))))), "tree-blocks")
    own_top = F.element_at("levels", -1).cast("string")
    largest = blocks.agg(F.max("size")).first()[0]
    if not largest or largest <= BLOCK:
        return blocks.select("*", F.array().cast(PATH).alias("above"), own_top.alias("top"))
    roots = blocks.where(F.col("size") > BLOCK).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
        own_top.alias("digest"), F.lit(True).alias("row"))
    higher = _paths(_climb(roots)).select("tree", F.col("place").alias("block"),
                                          F.col("path").alias("above"), "top")
    return blocks.join(higher, ["tree", "block"], "left").select(
        *blocks.columns, F.coalesce("above", F.array().cast(PATH)).alias("above"),
        F.coalesce("top", own_top).alias("top"))


PATH = "array<struct<left:string,right:string>>"


def _paths(blocks: DataFrame) -> DataFrame:
    """The nodes of all blocks, each with its siblings on the way to the top."""
    def siblings(at: Column) -> Column:
        def flank(level: Column, height: Column) -> Column:
            own = F.floor(at / F.pow(F.lit(ARITY), height))
            run = own - own % ARITY
            return F.struct(
                F.substr(level, (run * DIGEST_CHARS + 1).cast("int"),
                         ((own - run) * DIGEST_CHARS).cast("int")).cast("string").alias("left"),
                F.substr(level, ((own + 1) * DIGEST_CHARS + 1).cast("int"),
                         ((run + ARITY - 1 - own) * DIGEST_CHARS).cast("int"))
                .cast("string").alias("right"))
        return F.transform(F.slice("levels", 1, F.size("levels") - 1), flank)

    found = F.transform("nodes", lambda node, at: F.struct(
        node["place"].alias("place"), node["row"].alias("row"),
        F.concat(siblings(at), "above").alias("path")))
    return blocks.select("tree", "top", F.inline(found))


def manifest(records: DataFrame, part_col: str, id_col: str, digest_col: str) -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``path``.

    The digests of a part, in the order of ``id_col``, are the leaves of its tree.  Every three
    neighbours, or what is left of them at the end, are hashed to a parent until one node remains,
    the ``subroot``; a lone leaf is one itself.  The subroots in the order of ``part_col`` (null
    first, then by bytes) are the leaves of the tree that ends in ``root``.  ``path`` lists, from
    the leaf up to the root, the digests to the ``left`` and ``right`` that are hashed with it.

    Null ids come first.  Rows with equal ids are leaves of their own, ordered by digest.  Digests
    must not be null.  Existing columns named like the new ones are replaced.  An empty table gives
    an empty result.
    """
    kept = records.drop("subroot", "root", "path")
    part = F.col(part_col).cast("string")
    leaves = _placed(kept.select(
        F.when(part.isNull(), "").otherwise(F.concat(F.lit("="), part)).alias("tree"),
        F.col(id_col).alias("rank"), F.col(digest_col).alias("digest"),
        F.struct("*").alias("row")))
    parts = _climb(leaves)
    subroots = parts.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("rank"), F.col("top").alias("digest"),
        F.col("tree").alias("row"))
    whole = _paths(_climb(_placed(subroots))).select(
        F.col("row").alias("tree"), F.col("top").alias("root"), F.col("path").alias("to_root"))
    joined = parts.join(whole, "tree").withColumn("above", F.concat("above", "to_root"))
    return _paths(joined.withColumn("top", F.struct("top", "root"))).select(
        "row.*", F.col("top.top").alias("subroot"), F.col("top.root").alias("root"), "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 over all digests of a ``path``, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""),
                  256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to; it equals the manifest's only for an unchanged record."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(
        F.concat(s["left"], node, s["right"]), 256))
