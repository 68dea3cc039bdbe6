"""Related pages: those that are most often linked from the same sources.

Sources with few targets are joined with themselves, which gives every pair of pages that they link
together.  That would be far too many pairs for a hub, a source with very many targets.  Among pages
that share hubs only, the similarity depends on which hubs link to a page and on how many sources
it has.  So pages with the same hubs are handled as one kind, and per kind only the few pages
with the fewest sources can be among the best of any page: no other page of the kind precedes them.

Joining sources with themselves gives many times more rows than there are links, so the number of
tasks follows the number of pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.core import stored

#: Sources with more distinct targets than this are hubs.
HUB_TARGETS = 500
#: Pairs of pages with a common source that one task counts.
PAIRS_PER_TASK = 1_000_000


def _similarity() -> Column:
    """Shared sources over all sources of ``id`` and ``related_id``."""
    return F.col("common_sources") / (F.col("size") + F.col("related_size") - F.col("common_sources"))


def _first(rows: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The ``n`` first rows per key, numbered; tasks drop later ones before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", place.cast("int")).where(F.col("position") <= n)


def related_pages(edges: DataFrame, n: int = 10, hub_targets: int = HUB_TARGETS) -> DataFrame:
    """``id, position, related_id, common_sources, similarity`` of the ``n`` most related pages.

    ``edges`` are links ``(src, dst)``; repeated ones count once.  The similarity of two pages is the
    number of sources that link to both over the number that link to either.  Equal ones are ordered
    by id.  Pages that share no source are not related.  ``hub_targets`` changes the work, not the result.
    """
    links = stored(edges.select("src", F.col("dst").alias("id")).distinct(), "distinct-links")
    hubs = links.groupBy("src").count().where(F.col("count") > hub_targets).select("src")
    from_hubs = stored(links.join(hubs, "src", "left_semi"), "hub-links")
    others = links.join(hubs, "src", "left_anti")

    marks = from_hubs.groupBy("id").agg(F.bit_xor(F.xxhash64("src")).alias("mark"),
                                        F.bit_xor(F.xxhash64(F.lit(1), "src")).alias("mark2"))
    kinds = marks.groupBy("mark", "mark2").agg(F.min("id").alias("kind"))
    pages = stored(links.groupBy("id").agg(F.count(F.lit(1)).alias("size"))
                   .join(marks.join(kinds, ["mark", "mark2"]).select("id", "kind"), "id", "left"),
                   "linked-pages")
    same = pages.select(F.col("id").alias("related_id"), F.col("size").alias("related_size"),
                        F.col("kind").alias("related_kind"))

    kind_hubs = from_hubs.join(kinds.select(F.col("kind").alias("id")), "id")
    shared_hubs = stored(
        kind_hubs.select("src", F.col("id").alias("kind"))
        .join(kind_hubs.select("src", F.col("id").alias("related_kind")), "src")
        .groupBy("kind", "related_kind").agg(F.count(F.lit(1)).alias("hubs")), "shared-hubs")

    # one more than asked for, because a page may find itself
    fewest = _first(same.where("related_kind is not null"), ["related_kind"],
                    [F.col("related_size"), F.col("related_id")], n + 1).drop("position")
    by_kind = (pages.where("kind is not null").select("kind", "size").distinct()
               .join(shared_hubs, "kind").join(fewest, "related_kind")
               .withColumnRenamed("hubs", "common_sources"))
    best = _first(by_kind, ["kind", "size"], [_similarity().desc(), F.col("related_id")], n + 1)
    through_hubs = (pages.join(best.drop("position", "related_kind"), ["kind", "size"])
                    .where("id != related_id"))

    pairs = others.groupBy("src").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    tasks = max(1, math.ceil(pairs / PAIRS_PER_TASK))
    described = stored(others.join(pages, "id"), "described-links").repartition(tasks, "src")
    together = (described.join(described.select(
        "src", F.col("id").alias("related_id"), F.col("size").alias("related_size"),
        F.col("kind").alias("related_kind")), "src").where("id != related_id").drop("src")
        .repartition(tasks, "id", "related_id")
        .groupBy("id", "related_id", "size", "related_size", "kind", "related_kind")
        .agg(F.count(F.lit(1)).alias("few")))
    through_others = (together.join(shared_hubs, ["kind", "related_kind"], "left")
                      .withColumn("common_sources", F.col("few") + F.coalesce("hubs", F.lit(0))))

    columns = ["id", "size", "related_id", "related_size"]
    best_others = _first(through_others, ["id"], [_similarity().desc(), F.col("related_id")], n)
    pairs = (best_others.select(*columns, "common_sources")
             .unionByName(through_hubs.select(*columns, "common_sources"))
             .groupBy(*columns).agg(F.max("common_sources").alias("common_sources"))
             .withColumn("similarity", _similarity()))
    return _first(pairs, ["id"], [F.desc("similarity"), F.col("related_id")], n).select(
        "id", "position", "related_id", "common_sources", "similarity")
