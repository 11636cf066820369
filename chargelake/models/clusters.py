"""K-means clustering of sites into geographic regions and feature-based segments."""

from pyspark.sql import DataFrame, SparkSession

from chargelake.geo.spots import COORDINATE_COLUMNS
from chargelake.network import (
    CONNECTOR_COUNT,
    DC_COUNT,
    MAX_KW,
    Network,
    get_geolocated_sites,
)
from chargelake.operators.kmeans import fit_kmeans
from chargelake.operators.staging import stage
from chargelake.sources.dataset import Dataset

_SEGMENT_FEATURES = {
    "log_connectors": "ln(connectors)",
    "log_max_kw": "ln(max_kw)",
    "dc_share": "dc / connectors",
}


def cluster_into_regions(locations: DataFrame, num_regions: int = 16) -> DataFrame:
    """Assign each geolocated site to the nearest region centroid, using Euclidean distance in degrees."""
    sites = stage(get_geolocated_sites(locations))
    model = fit_kmeans(sites, COORDINATE_COLUMNS, num_regions, tolerance=0.05)
    return model.assign(sites, "region_no").select(
        "site_id",
        "region_no",
        model.centre("region_no", "latitude").alias("centre_lat"),
        model.centre("region_no", "longitude").alias("centre_lon"),
    )


def segment_sites(network: Network, num_segments: int = 6) -> DataFrame:
    """Cluster sites that have positive-power connectors by those connectors' count, maximum power and DC share."""
    totals = {"connectors": CONNECTOR_COUNT, "max_kw": MAX_KW, "dc": DC_COUNT}
    site_totals = (
        network.with_connectors_where("power_kw > 0")
        .sites_with_totals([], totals)
        .filter("connectors > 0")
    )
    sites = stage(
        site_totals.selectExpr(
            "site_id",
            *(f"{value} AS {name}" for name, value in _SEGMENT_FEATURES.items()),
        )
    )
    model = fit_kmeans(
        sites, list(_SEGMENT_FEATURES), num_segments, tolerance=0.02, standardise=True
    )
    return model.assign(sites, "segment").select(*sites.columns, "segment")


def service_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into 16 compact service regions, each with a centroid.

    Every geolocated site is assigned to the nearest centroid. The result is deterministic for a given set of sites.
    """
    return cluster_into_regions(Dataset(spark, data_dir).locations)


def site_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into six segments by size, power and share of DC connectors.

    Only connectors with positive power are included. The three features are standardized to carry equal weight.
    """
    return segment_sites(Network.read(spark, data_dir))
