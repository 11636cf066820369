"""Detection and clustering of duplicate sites in the registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    trim,
)

from chargelake.geo.spots import COORDINATE_COLUMNS
from chargelake.network import filter_valid_coordinates, get_geolocated_sites, sites
from chargelake.operators.graphs import connected_components
from chargelake.operators.hot_keys import look_up
from chargelake.operators.proximity import PointIndex
from chargelake.operators.staging import stage
from chargelake.sources.dataset import Dataset

DUPLICATE_RADIUS_METRES = 50


def find_candidate_pairs(
    locations: DataFrame, radius_metres: float = DUPLICATE_RADIUS_METRES
) -> DataFrame:
    """Return site pairs within the radius, with the edit distance between their names and a same-operator flag."""
    sites_df = get_geolocated_sites(locations, "name", "operator").withColumnRenamed(
        "site_id", "id"
    )
    index = PointIndex.build(sites_df.withColumn("name", lower(trim("name"))))
    pairs_df = index.pairs_within(index.points, radius_metres / 1000).filter(
        "id < point.id"
    )
    return pairs_df.selectExpr(
        "id AS site_a",
        "point.id AS site_b",
        "distance_km * 1000 AS distance_m",
        "levenshtein(name, point.name) AS name_edits",
        "coalesce(operator = point.operator, false) AS same_operator",
    )


def cluster_duplicate_sites(
    locations: DataFrame, radius_metres: float = DUPLICATE_RADIUS_METRES
) -> DataFrame:
    """Label each site with the lowest ID and the size of its duplicate cluster (connected component).

    Sites within the radius are linked if their operators match after trimming and
    lowercasing, or if either operator is null.
    """
    sites_df = stage(
        sites(locations, *COORDINATE_COLUMNS, "operator").drop("source_location_id")
    )
    null_operator_key = lit("")
    operator_key = coalesce(
        concat(lit("="), lower(trim("operator"))), null_operator_key
    )
    index = PointIndex.build(
        filter_valid_coordinates(sites_df).select(
            col("site_id").alias("id"), *COORDINATE_COLUMNS, operator_key.alias("layer")
        )
    )
    # Each site probes both its own operator's index layer and the null-operator layer.
    probes_df = index.points.withColumn(
        "layer", explode(array_distinct(array("layer", null_operator_key)))
    )
    clusters_df = stage(
        connected_components(index.links(probes_df, radius_metres / 1000)).toDF(
            "site_id", "survivor_id"
        )
    )
    clusters_with_size_df = look_up(
        clusters_df, clusters_df.groupBy("survivor_id").count(), ["survivor_id"]
    )
    return sites_df.join(clusters_with_size_df, "site_id", "left").selectExpr(
        "site_id",
        "coalesce(survivor_id, site_id) AS survivor_id",
        "coalesce(count, 1) AS cluster_size",
    )


def duplicate_site_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate duplicate site pairs within 50 metres, with features for deciding whether they match.

    Each pair appears once, with its distance, the edit distance between the names, and whether the operators
    are equal.
    """
    return find_candidate_pairs(Dataset(spark, data_dir).locations)


def duplicate_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate sites and resolve each cluster to one surviving site.

    Sites are linked transitively if they are within 50 metres and their operators match or either is null.
    """
    return cluster_duplicate_sites(Dataset(spark, data_dir).locations)
