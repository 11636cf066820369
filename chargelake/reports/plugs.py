"""Reports on plug type distribution and frequent plug combinations."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, product, year

from chargelake.network import CONNECTOR_COUNT, Network
from chargelake.operators.hot_keys import look_up
from chargelake.operators.reduce import exact_median
from chargelake.operators.staging import stage_with_metrics, stage

_CONNECTORS = {"connectors": CONNECTOR_COUNT}


def plug_mix_per_year(network: Network) -> DataFrame:
    """Return the connector count, share of the yearly total and median power per commissioning year and plug type."""
    counts = network.totals_per_location(_CONNECTORS, by=["connector_type", "power_kw"])
    commissioned = network.locations.filter("commissioned IS NOT NULL")
    with_year = counts.join(
        commissioned.select(
            "location_id", year("commissioned").alias("commissioned_year")
        ),
        "location_id",
    )
    plug_stats = stage(
        exact_median(
            with_year,
            ["commissioned_year", "connector_type"],
            "power_kw",
            weight="connectors",
        )
    )
    yearly_totals = plug_stats.groupBy("commissioned_year").agg(
        F.sum("weight").alias("total")
    )
    return look_up(plug_stats, yearly_totals, ["commissioned_year"]).selectExpr(
        "commissioned_year",
        "connector_type",
        "weight AS connectors",
        "weight / total AS share",
        "median AS median_kw",
    )


def frequent_plug_sets(
    network: Network, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find plug itemsets that meet `min_support` among sites with a known plug type, with their support and lift."""
    filtered_network = network.with_connectors_where("connector_type IS NOT NULL")
    site_lookup = network.locations.filter("source_location_id IS NOT NULL")
    site_plugs = filtered_network.totals_per_location(
        _CONNECTORS, by=["connector_type"]
    ).join(site_lookup, "location_id")
    site_plugs = stage(
        site_plugs.selectExpr(
            "source_location_id AS site", "connector_type AS plug"
        ).distinct()
    )
    site_count = max(site_plugs.select("site").distinct().count(), 1)
    min_sites = math.ceil(min_support * site_count)

    # An infrequent plug cannot be part of a frequent itemset, so prune it to keep each site's basket small.
    frequent_plugs = stage_with_metrics(
        site_plugs.groupBy("plug").count().filter(col("count") >= min_sites)
    )
    baskets = (
        look_up(site_plugs, frequent_plugs, ["plug"], "left_semi")
        .groupBy("site")
        .agg(collect_list("plug").alias("items"))
    )
    baskets = stage_with_metrics(baskets.select("items"))
    # Subtract 0.5 from the minimum count so that floating-point error cannot shift the threshold.
    fp_growth = FPGrowth(minSupport=(min_sites - 0.5) / max(baskets.count, min_sites))
    itemsets = fp_growth.fit(baskets.rows).freqItemsets.selectExpr(
        "sort_array(items) AS plugs", "freq AS sites"
    )

    items = look_up(
        itemsets.withColumn("plug", explode("plugs")), frequent_plugs, ["plug"]
    )
    expected_support = product(col("count") / site_count)
    support = col("sites") / site_count
    return items.groupBy("plugs", "sites").agg(
        support.alias("support"), (support / expected_support).alias("lift")
    )


def plug_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plug type's share and median power by commissioning year.

    A connector's commissioning year comes from its EVSE's location. The median is exact.
    """
    return plug_mix_per_year(Network.read(spark, data_dir))


def plug_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plug combinations available at 1% or more of sites.

    `support` is the share of sites with every plug in the combination. A `lift` above 1 means that the plugs
    co-occur more often than expected if they were independent.
    """
    return frequent_plug_sets(Network.read(spark, data_dir))
