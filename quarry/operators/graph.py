"""Graph algorithms as loops of DataFrame joins and aggregates.

Connected components use the alternating large-star / small-star rounds of Kiveris
et al. ("Connected Components in MapReduce and Beyond", SoCC 2014).  The number of
rounds grows with the logarithm of the component size rather than its diameter, so
long chains converge quickly.  No neighbour list is ever collected: each star step is
a ``min`` aggregate (partially aggregated before its shuffle) plus an equi-join, and
hub vertices are split by adaptive skew-join handling.  The joins merge sorted rows: a broadcast
would collect labels on Spark's driver in every round.

Shortest paths contract chains of vertices by pointer doubling and relax distances on what
is left, so the number of rounds does not grow with the length of a chain.

PageRank repeats one join and one aggregate, in which only pages with enough new weight take part,
until a bound on the error of every rank is small enough.

Every round's result is stored under the session's reliable checkpoint folder, which
cuts the lineage and lets a lost executor be recovered from stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.core import stored

UNREACHABLE = 2147483647
#: Rounds of PageRank between two stored results.
ROUNDS_PER_JOB = 8
#: Links of a page that PageRank keeps in one row, about.
LINKS_PER_ROW = 1000
#: PageRank sets pages aside when fewer than one in so many has weight to pass on.
FEW_PAGES = 16


def adjacency_edges(adjacency: DataFrame, id_col: str = "vertex_id",
                    neighbors_col: str = "neighbors") -> DataFrame:
    """``(src, dst)`` for every neighbour entry of an adjacency list."""
    return adjacency.select(F.col(id_col).alias("src"), F.explode(neighbors_col).alias("dst"))


def adjacency_vertices(adjacency: DataFrame, id_col: str = "vertex_id",
                       neighbors_col: str = "neighbors") -> DataFrame:
    """Distinct ids that own a list or appear in one."""
    ids = adjacency.select(F.explode(F.concat(F.array(id_col), F.col(neighbors_col))).alias("id"))
    return ids.distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(u, v)`` with ``u > v``; self-loops and repeats removed."""
    return (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _smallest(e: DataFrame) -> DataFrame:
    """``(u, m)``: the smallest neighbour of each ``u``.

    The result is stored, which lets the join that follows split the rows of a hub: adaptive
    execution leaves a side alone that comes straight from an aggregate.
    """
    return stored(e.groupBy("u").agg(F.min("v").alias("m")), "smallest")


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a vertex to the smallest id of its neighbourhood."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = both.where(F.col("v") > F.col("u"))
    return (larger.join(_smallest(both).hint("merge"), "u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a vertex and all its smaller neighbours to the smallest of them."""
    m = _smallest(e)
    moved = (e.join(m.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
             .where(F.col("u") != F.col("v")))
    return moved.unionByName(m.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex has at most one smaller neighbour and that one has none."""
    ends = e.select(F.col("u").alias("id"), F.lit(1).alias("below")).unionByName(
        e.select(F.col("v").alias("id"), F.lit(0).alias("below")))
    return (ends.groupBy("id").agg(F.sum("below").alias("below"), F.min("below").alias("top"))
            .where((F.col("below") > 1) | ((F.col("below") == 1) & (F.col("top") == 0)))
            .isEmpty())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: each vertex labelled with the smallest id of its component.

    Edges are used in both directions.  ``vertices`` needs an ``id`` column; vertices
    named only by edges are included as well.
    """
    e = first = stored(_canonical(edges), "edges")
    while not _is_star_forest(e):
        e = stored(_small_star(stored(_large_star(e), "large-star")), "small-star")
    leaves = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
    ids = (vertices.select("id").unionByName(first.select(F.col("u").alias("id")))
           .unionByName(first.select(F.col("v").alias("id")))
           .unionByName(edges.where("src = dst").select(F.col("src").alias("id"))).distinct())
    return (ids.join(leaves.hint("merge"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_sizes(components: DataFrame) -> DataFrame:
    """``(component, size)``: number of vertices per component."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def _chain_vertices(edges: DataFrame, source: int) -> DataFrame:
    """``(id, low, high)``: vertices that a path enters in at most two ways, and from where.

    One that is entered in two ways may lead back there and to junctions (vertices entered in more
    than two ways, such as hubs), but nowhere else.  So no edge inside a chain continues two others.
    """
    entered = stored(edges.groupBy(F.col("dst").alias("id")).agg(
        F.min("src").alias("low"), F.max("src").alias("high"), F.count(F.lit(1)).alias("ways"))
        .where(F.col("id") != F.lit(source)), "entered")
    narrow, junctions = entered.where("ways <= 2"), entered.where("ways > 2").select("id")
    leaving = edges.join(narrow.where("ways = 2"), F.col("src") == F.col("id")).where(
        "dst NOT IN (low, high)").select("src", "dst")
    branching = leaving.join(junctions, F.col("dst") == F.col("id"), "left_anti")
    return narrow.join(branching, F.col("id") == F.col("src"), "left_anti").drop("ways")


def _segments(edges: DataFrame, inner: DataFrame) -> DataFrame:
    """``(start, dst, hops)``: each directed edge traced back to where its chain begins.

    An edge that leaves a chain vertex continues the edges that lead there from another side: one
    along the chain, up to two where it turns off to a junction.  Every round joins the edges with
    the ones they point back to, which doubles the stretch covered, and stops when only closed
    rings are left, which nothing leads into.
    """
    sides = F.array_remove(F.array_distinct(F.array("low", "high")), F.col("dst"))
    behind = F.when(F.col("id").isNull(), F.array(F.lit(None).cast("bigint"))).otherwise(sides)
    traced = stored(edges.join(inner, edges["src"] == inner["id"], "left").select(
        "src", "dst", F.when(F.col("id").isNull(), F.col("src")).alias("start"),
        F.lit(1).cast("bigint").alias("hops"), F.explode(behind).alias("back_src"),
        F.when(F.col("id").isNotNull(), F.col("src")).alias("back_dst")), "chains")
    left, before = traced.where("start is null").count(), None
    while left and left != before:
        back = traced.select(F.col("src").alias("back_src"), F.col("dst").alias("back_dst"),
                             F.col("start").alias("s"), F.col("hops").alias("h"),
                             F.col("back_src").alias("bs"), F.col("back_dst").alias("bd"))
        further = (traced.where("start is null").join(back, ["back_src", "back_dst"])
                   .select("src", "dst", F.col("s").alias("start"),
                           (F.col("hops") + F.col("h")).alias("hops"),
                           F.col("bs").alias("back_src"), F.col("bd").alias("back_dst")))
        traced = stored(traced.where("start is not null").unionByName(further), "chains")
        left, before = traced.where("start is null").count(), left
    return traced.where("start is not null").select("start", "dst", "hops")


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int = 1) -> DataFrame:
    """``(id, distance)``: directed hop count from ``source``; 2147483647 if unreachable.

    Vertices that a path can only pass along a chain are contracted: each way through them
    becomes a single step with a length.  The distances of the other vertices are relaxed until
    none improves, and one last step from there reaches the insides of the chains.
    """
    ids = stored(vertices.select("id").unionByName(edges.select(F.col("src").alias("id")))
                 .unionByName(edges.select(F.col("dst").alias("id"))).distinct(), "vertices")
    useful = stored(edges.select("src", "dst").where(
        (F.col("src") != F.col("dst")) & (F.col("dst") != F.lit(source))).distinct(), "edges")
    inner = stored(_chain_vertices(useful, source), "chain-vertices")
    segments = stored(_segments(useful, inner), "segments")
    roads = stored(segments.join(inner, segments["dst"] == inner["id"], "left_anti")
                   .groupBy("start", "dst").agg(F.min("hops").alias("hops")), "roads")

    def onwards(reached: DataFrame, steps: DataFrame) -> DataFrame:
        return (steps.join(reached, steps["start"] == reached["id"])
                .select(F.col("dst").alias("id"), (F.col("distance") + F.col("hops"))
                        .alias("distance"), F.lit(None).cast("bigint").alias("known")))

    known = stored(ids.where(F.col("id") == F.lit(source)).select(
        "id", F.lit(0).cast("bigint").alias("distance"), F.lit(True).alias("improved")), "reached")
    while not known.where("improved").isEmpty():
        settled = known.select("id", "distance", F.col("distance").alias("known"))
        nearest = (settled.unionByName(onwards(known.where("improved"), roads)).groupBy("id")
                   .agg(F.min("distance").alias("distance"), F.min("known").alias("known")))
        known = stored(nearest.select("id", "distance", (
            F.col("known").isNull() | (F.col("distance") < F.col("known"))).alias("improved")),
            "reached")
    reached = (known.select("id", "distance").unionByName(onwards(known, segments).drop("known"))
               .groupBy("id").agg(F.min("distance").alias("distance")))
    return ids.join(reached, "id", "left").select(
        "id", F.coalesce("distance", F.lit(UNREACHABLE).cast("bigint")).alias("distance"))


def pagerank(pages: DataFrame, links: DataFrame, damping: float = 0.85,
             accuracy: float = 1e-4) -> DataFrame:
    """``(id, rank)``: the chance to be at each page after very many steps.

    A step follows a random link of the page with probability ``damping``; repeated links count each
    time.  Otherwise, and from pages without links, it goes to any page.  The ranks add up to 1.

    Steps to any page favour none, so they only scale all ranks alike.  Every page therefore starts with
    a weight of 1 and passes on what it gets, and the weights are divided by their sum at the end.
    What all pages together still hold back adds at most a fraction ``e`` to each weight if no page
    holds back more than ``e``.  So a page passes nothing on until more than ``accuracy / 6`` is waiting.
    Once that holds for few pages, the others are set aside, and rounds only deal with pages that get
    something new; these may again hold back as much.
    Several rounds run in one job, which shuffles the links once for all of them.
    """
    least = accuracy / 6
    leaving = links.groupBy("src").agg(F.count(F.lit(1)).alias("all"))
    repeats = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    shares = (repeats.join(leaving, "src")
              .groupBy("src", (F.col("n") / F.col("all") * damping).alias("share"),
                       F.pmod(F.xxhash64("dst"), F.ceil(F.col("all") / LINKS_PER_ROW)).alias("part"))
              .agg(F.collect_list("dst").alias("targets")).select("src", "targets", "share"))
    ids = stored(pages.select("id").unionByName(links.select(F.col("dst").alias("id"))).distinct(), "pages")
    itself = ids.select(F.col("id").alias("src"), F.array("id").alias("targets"),
                        F.lit(None).cast("double").alias("share"))  # keeps what a page has
    roads = stored(shares.unionByName(itself), "shares")
    weights = ids.select("id", F.lit(1.0).alias("weight"), F.lit(1.0).alias("waiting"))
    aside, busy = weights.limit(0), 1
    while busy:
        for _ in range(ROUNDS_PER_JOB):
            weights = _passed_on(roads, weights, least)
        weights = stored(weights, "weights")
        busy, known = weights.agg(F.count_if(F.col("waiting") > least), F.count(F.lit(1))).first()
        if busy and busy * FEW_PAGES < known and aside.isEmpty():
            aside, weights = weights, weights.where(F.col("waiting") > least).withColumn("weight", F.lit(0.0))
    weights = stored(weights.unionByName(aside).groupBy("id").agg(F.sum("weight").alias("weight")), "weights")
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("id", (F.col("weight") / total).alias("rank"))


def _passed_on(roads: DataFrame, weights: DataFrame, least: float) -> DataFrame:
    """``id, weight, waiting`` after pages with more than ``least`` waiting passed it on."""
    own, ready = F.col("share").isNull(), F.col("waiting") > least
    passed = F.col("waiting") * F.col("share")
    return (roads.join(weights.withColumnRenamed("id", "src").hint("merge"), "src").where(own | ready)
            .select(F.explode("targets").alias("id"), "weight", "waiting", "share").groupBy("id").agg(
                F.sum(F.when(own, F.col("weight")).otherwise(passed)).alias("weight"),
                F.sum(F.when(~own, passed).when(ready, 0.0).otherwise(F.col("waiting"))).alias("waiting")))
