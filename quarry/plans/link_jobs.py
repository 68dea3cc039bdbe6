"""Link analysis jobs over the ``link_lines`` table and the league side files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.core import read_table
from quarry.operators import graph
from quarry.operators import links as ops
from quarry.operators import related
from quarry.sources import side_files
from quarry.sources.sinks import write_key_values, write_lines

TOP_N = 10
LEAGUE_PATH = "league/league_1.txt"


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.read_link_lists(read_table(spark, data_dir, "link_lines"))


def _degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.in_degree(_lists(spark, data_dir))


def _league(spark: SparkSession, data_dir: str) -> DataFrame:
    return side_files.read_id_list(read_table(spark, data_dir, "landing_lines"), LEAGUE_PATH)


def read_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid link lines as ``line_no, id, targets``."""
    return _lists(spark, data_dir)


def quarantined_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed non-blank link lines with their text."""
    return ops.quarantined_link_lines(read_table(spark, data_dir, "link_lines"))


def link_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid, blank and malformed link lines per reason."""
    return ops.line_quality(read_table(spark, data_dir, "link_lines"))


def run_link_quarantine_counts(spark: SparkSession, data_dir: str, output_dir: str,
                               load: str) -> None:
    """Keep the counts of one load in its own folder, so that loads can be compared."""
    link_quarantine_counts(spark, data_dir).write.mode("overwrite").parquet(
        f"{output_dir.rstrip('/')}/load={load}")


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(src, dst)`` row per link occurrence."""
    return ops.link_edges(_lists(spark, data_dir))


def all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page id seen as a source or a target."""
    return ops.all_pages(_lists(spark, data_dir))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound links of every page, zeros included."""
    return _degrees(spark, data_dir)


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages no link points to."""
    return ops.orphan_pages(_degrees(spark, data_dir))


def top_popular_links(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most linked pages, listed by in-degree ascending."""
    return ops.top_popular_links(_degrees(spark, data_dir), n)


def league_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree of the league pages present in the link graph."""
    return ops.league_members(_degrees(spark, data_dir), _league(spark, data_dir))


def popularity_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each league page among the league members."""
    return ops.popularity_league(_degrees(spark, data_dir), _league(spark, data_dir))


def approx_in_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of page in-degree."""
    return ops.in_degree_quantiles(_degrees(spark, data_dir))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the link graph."""
    lists = _lists(spark, data_dir)
    return graph.connected_components(ops.all_pages(lists), ops.link_edges(lists))


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every page of the link graph."""
    lists = _lists(spark, data_dir)
    return graph.pagerank(ops.all_pages(lists), ops.link_edges(lists))


def related_pages(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` pages that are most often linked from the same sources as a page."""
    return related.related_pages(ops.link_edges(_lists(spark, data_dir)), n)


def run_orphan_pages(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write one orphan page id per line, quarantining malformed link lines beside them."""
    write_lines(orphan_pages(spark, data_dir), f"{output_dir.rstrip('/')}/orphans", "id")
    quarantined_link_lines(spark, data_dir).write.mode("overwrite").parquet(
        f"{output_dir.rstrip('/')}/quarantine")


def run_top_popular_links(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write ``id<TAB>in_degree`` lines of the most linked pages."""
    write_key_values(top_popular_links(spark, data_dir).coalesce(1), output_dir,
                     "id", "in_degree")
