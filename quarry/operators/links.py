"""Link analysis over ``src: dst dst ...`` link lists.

In-degree is computed in one scan and one shuffle: each line yields its source with
weight 0 and each target occurrence with weight 1, and a partial aggregate absorbs
the heavily linked pages before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# White space that may surround a link line; blanks and tabs alone separate its ids.
_BLANKS = " \t\n\x0B\f\r"
_NOT_A_NUMBER = "[^0-9]"


def parse_link_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Classify raw link lines: ``line_no, value, status, id, targets``.

    ``status`` is 'blank' (only whitespace), 'invalid' (not the link grammar, or an id
    beyond 64 bits) or 'valid'.  Targets keep their order, repeats and self-links.
    """
    v = F.col(col)
    text = F.btrim(v, F.lit(_BLANKS))
    colon = F.instr(text, ":")
    source = F.substring_index(text, ":", 1)
    listed = F.ltrim(F.substr(text, colon + 1), F.lit(" \t"))
    targets = F.when(listed == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(listed, "[ \\t]+"), lambda t: t.try_cast("bigint")))
    numbers = ((colon > 1) & ~source.rlike(_NOT_A_NUMBER) & ~listed.rlike("[^0-9 \\t]"))
    parsed = lines.select(
        "line_no", v.alias("value"),
        F.when(text == "", "blank").when(numbers, "ok").otherwise("invalid").alias("shape"),
        source.try_cast("bigint").alias("id"), targets.alias("targets"))
    bad_number = F.col("id").isNull() | F.exists("targets", lambda t: t.isNull())
    status = (F.when(F.col("shape") != "ok", F.col("shape"))
              .when(bad_number, F.lit("invalid")).otherwise(F.lit("valid")))
    return parsed.select("line_no", "value", status.alias("status"), "id", "targets")


def read_link_lists(lines: DataFrame, col: str = "value") -> DataFrame:
    """Valid link lines as ``line_no, id, targets``."""
    return (parse_link_lines(lines, col).where(F.col("status") == "valid")
            .select("line_no", "id", "targets"))


def quarantined_link_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Non-blank lines that are not valid link lists, with their text."""
    return (parse_link_lines(lines, col).where(F.col("status") == "invalid")
            .select("line_no", "value"))


def line_quality(lines: DataFrame, col: str = "value") -> DataFrame:
    """``status, lines``: how many link lines are valid, blank, or malformed in which way.

    The first reason that applies counts.  All five statuses are listed, with 0 where none.
    """
    parsed = parse_link_lines(lines, col)
    text = F.btrim("value", F.lit(_BLANKS))
    source = F.substring_index(text, ":", 1)
    bad_source = source.rlike(_NOT_A_NUMBER) | source.try_cast("bigint").isNull()
    status = (F.when(F.col("status") != "invalid", F.col("status"))
              .when(F.instr(text, ":") == 0, "no_colon").when(bad_source, "bad_source")
              .otherwise("bad_target"))
    names = ["valid", "blank", "no_colon", "bad_source", "bad_target"]
    counts = parsed.select(status.alias("status")).agg(
        *[F.count_if(F.col("status") == n).alias(n) for n in names])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("status"), F.col(n).alias("lines")) for n in names])).alias("r")
    ).select("r.status", "r.lines")


def link_edges(lists: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per target occurrence."""
    return lists.select(F.col("id").alias("src"), F.explode("targets").alias("dst"))


def all_pages(lists: DataFrame) -> DataFrame:
    """Distinct ids seen as a source or a target."""
    ids = lists.select(F.explode(F.concat(F.array("id"), "targets")).alias("id"))
    return ids.distinct()


def in_degree(lists: DataFrame) -> DataFrame:
    """Inbound link count of every page; sources add 0, each target occurrence 1."""
    ids = lists.select(F.posexplode(F.concat(F.array("id"), "targets")).alias("pos", "id"))
    return ids.groupBy("id").agg(F.count_if(F.col("pos") > 0).alias("in_degree"))


def orphan_pages(degrees: DataFrame) -> DataFrame:
    """Pages with no inbound link."""
    return degrees.where(F.col("in_degree") == 0).select("id")


def top_popular_links(degrees: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most linked pages; the larger id wins a tie.  Output ascending."""
    top = degrees.orderBy(F.desc("in_degree"), F.desc("id")).limit(n)
    return top.orderBy("in_degree", "id")


def league_members(degrees: DataFrame, league: DataFrame) -> DataFrame:
    """In-degree of the league ids that are pages (semi join on a checked-size list)."""
    ids = league.select("id").distinct()
    return degrees.join(ids, "id", "left_semi").select("id", "in_degree")


def popularity_league(degrees: DataFrame, league: DataFrame) -> DataFrame:
    """Rank of each league member: members with strictly lower in-degree.

    The ranks come from the number of members per in-degree, a much shorter list.
    """
    members = league_members(degrees, league)
    lower = Window.orderBy("in_degree").rowsBetween(Window.unboundedPreceding, -1)
    ranks = members.groupBy("in_degree").agg(F.count(F.lit(1)).alias("n")).select(
        "in_degree", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("rank"))
    return members.join(ranks, "in_degree").select("id", "rank")


def in_degree_quantiles(degrees: DataFrame, quantiles=(0.5, 0.9, 0.99),
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate in-degree quantiles (Greenwald-Khanna, rank error ``1/accuracy``)."""
    qs = list(quantiles)
    approx = degrees.agg(F.percentile_approx("in_degree", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"),
                         F.col("v").alias("in_degree"))
    return (approx.select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").alias("quantile"),
                    F.col("p.in_degree").cast("bigint").alias("in_degree")))
