"""Entry points that run the graph analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from triplake.graph.communities import detect_communities
from triplake.graph.pagerank import pagerank
from triplake.graph.paths import find_fastest_paths, compute_median_leg_times
from triplake.sources.dataset import read_table, read_trips


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip graph."""
    return pagerank(read_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-to-zone travel time matrix from shortest paths over observed routes."""
    return find_fastest_paths(compute_median_leg_times(read_trips(spark, data_dir)))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas within which most trips stay."""
    return detect_communities(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )
