"""Graph jobs over the ``adjacency`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.core import read_table
from quarry.operators import graph
from quarry.sources.sinks import write_key_values

SOURCE_VERTEX = 1


def _graph(spark: SparkSession, data_dir: str):
    adjacency = read_table(spark, data_dir, "adjacency")
    return graph.adjacency_vertices(adjacency), graph.adjacency_edges(adjacency)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex with the smallest id of its (undirected) component."""
    return graph.connected_components(*_graph(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex count of every connected component."""
    return graph.component_sizes(connected_components(spark, data_dir))


def shortest_paths(spark: SparkSession, data_dir: str, source: int = SOURCE_VERTEX) -> DataFrame:
    """Directed hop distance from ``source`` to every vertex."""
    return graph.shortest_paths(*_graph(spark, data_dir), source=source)


def run_connected_components(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write ``id<TAB>component`` lines."""
    write_key_values(connected_components(spark, data_dir), output_dir, "id", "component")


def run_shortest_paths(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write ``id<TAB>distance`` lines."""
    write_key_values(shortest_paths(spark, data_dir), output_dir, "id", "distance")
