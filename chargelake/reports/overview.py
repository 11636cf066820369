"""Network overview reports: site summaries, regional rollups, operator market share and growth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    lead,
    row_number,
    trim,
    trunc,
    upper,
    when,
)

from chargelake.functions.times import month_sequence
from chargelake.network import (
    CONNECTOR_COUNT,
    DC_COUNT,
    MAX_KW,
    TOTAL_KW,
    TOTAL_KW_TYPE,
    Network,
    sites,
)
from chargelake.operators.hot_keys import HotKeys
from chargelake.operators.joins import join_null_safe
from chargelake.sources.dataset import Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import Table


def summarise_sites(network: Network) -> DataFrame:
    """Return one row per site with its EVSE count, connector counts and installed power."""
    metrics = {
        "connector_count": CONNECTOR_COUNT,
        "dc_count": DC_COUNT,
        "total_kw": TOTAL_KW,
        "max_kw": MAX_KW,
    }
    site_lookup = network.locations.select("location_id", "source_location_id")
    site_evses = HotKeys.find(network.evses, ["location_id"]).look_up(
        network.evses, site_lookup, "inner"
    )
    site_evses = site_evses.groupBy("source_location_id").agg(
        count_distinct("source_evse_id").alias("evse_count")
    )
    summary = network.sites_with_totals(["country_code", "operator"], metrics).join(
        site_evses, "source_location_id", "left"
    )
    summary = summary.fillna(0, ["evse_count", "connector_count", "dc_count"])
    columns = (
        "site_id",
        "source_location_id",
        "country_code",
        "operator",
        "evse_count",
        *metrics,
    )
    return summary.select(*columns).withColumn(
        "total_kw", col("total_kw").cast(TOTAL_KW_TYPE)
    )


def store_site_summary(lake: Lakehouse, network: Network) -> Table:
    """Write the site summary partitioned by `country`.

    Partition paths cannot distinguish empty strings from nulls, or 'us' from 'US' on some file systems, so the
    partition key is the normalized code and the original value is kept in `country_code`.
    """
    normalized_code = upper(trim("country_code"))
    country = when(normalized_code.rlike(r"^[A-Z]{2,3}\z"), normalized_code).otherwise(
        "other"
    )
    summary = summarise_sites(network).withColumn("country", country)
    return lake.table("gold", "site_summary", partition_by=["country"]).replace(summary)


def roll_up(network: Network) -> DataFrame:
    """Aggregate connectors, distinct sites and installed power by city, county and country, with a grand total."""
    metrics = {"connectors": CONNECTOR_COUNT, "total_kw": TOTAL_KW}
    region_keys = ("country_code", "county", "city")
    sums = [F.sum(name).alias(name) for name in metrics]
    per_location = network.totals_per_location(metrics).join(
        network.locations, "location_id"
    )
    per_site = per_location.groupBy(*region_keys, "source_location_id").agg(*sums)
    level = expr(
        "get(array('city', 'county', 'country', 'all'), bit_count(grouping_id())) AS level"
    )
    subtotals = per_site.rollup(*region_keys).agg(
        level, *sums, count_distinct("source_location_id").alias("sites")
    )
    # A rollup over empty input has no grand total, so union in a row of zeros.
    zero_row = network.locations.sparkSession.sql(
        "SELECT 'all' AS level, 0L AS connectors, 0L AS sites"
    )
    grouped = subtotals.unionByName(zero_row, allowMissingColumns=True).groupBy(
        "level", *region_keys
    )
    return grouped.agg(
        sums[0],
        F.sum("sites").alias("sites"),
        F.sum("total_kw").cast(TOTAL_KW_TYPE).alias("total_kw"),
    )


def top_operators(locations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each state's top operators by site count, with market share and market concentration (HHI)."""
    market_keys = ("country_code", "county")
    counts = (
        sites(locations, *market_keys, "operator")
        .filter("operator != ''")
        .groupBy(*market_keys, "operator")
    )
    counts = counts.agg(count("*").alias("sites"))
    market_totals = counts.groupBy(*market_keys).agg(
        F.sum("sites").alias("total"), F.sum(col("sites") ** 2).alias("squares")
    )
    # Spark pushes down the rank filter, so each task keeps only its top N rows per market before the shuffle.
    rank_window = Window.partitionBy(*market_keys).orderBy(desc("sites"), "operator")
    top_ranked = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return join_null_safe(top_ranked, market_totals, market_keys).selectExpr(
        *market_keys,
        "place",
        "operator",
        "sites",
        "sites / total AS share",
        "squares / total / total AS concentration"
    )


def monthly_growth(locations: DataFrame) -> DataFrame:
    """Return a gap-filled monthly series of new sites, cumulative sites and year-over-year growth per country."""
    commissioned_sites = sites(locations, "country_code", "commissioned").filter(
        "commissioned IS NOT NULL"
    )
    openings = commissioned_sites.groupBy(
        "country_code", trunc("commissioned", "month").alias("opened")
    ).count()
    # These windows operate on monthly aggregates rather than individual sites.
    next_opening = lead("opened").over(
        Window.partitionBy("country_code").orderBy("opened")
    )
    intervals = openings.withColumn(
        "until", coalesce(add_months(next_opening, -1), "opened")
    )
    monthly = intervals.withColumn("month", explode(month_sequence("opened", "until")))
    monthly = monthly.selectExpr(
        "country_code", "month", "IF(month = opened, count, 0) AS new_sites"
    )
    month_window = Window.partitionBy("country_code").orderBy("month")
    totals = monthly.withColumns(
        {
            "total_sites": F.sum("new_sites").over(month_window),
            "last_12_months": F.sum("new_sites").over(month_window.rowsBetween(-11, 0)),
        }
    )
    return totals.withColumn(
        "yearly_growth",
        col("last_12_months") / lag("total_sites", 12).over(month_window),
    )


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the EVSE count, connector counts and installed power of each distinct site.

    Writes the summary to a table partitioned by country and returns the stored rows.
    """
    return (
        store_site_summary(Lakehouse.temporary(spark), Network.read(spark, data_dir))
        .read()
        .drop("country")
    )


def network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connectors, sites and installed power, with subtotals by country, state and city.

    Unlike the gold layer, this covers all countries and joins connectors to locations through their EVSE.
    `level` distinguishes a subtotal from a group with a null key.
    """
    return roll_up(Network.read(spark, data_dir))


def operator_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five operators and the market concentration in each state.

    Operators are ranked by site count; sites without an operator are excluded. `concentration` is the
    Herfindahl-Hirschman index (HHI): the sum of all operators' squared shares, which is 1 for a monopoly.
    """
    return top_operators(Dataset(spark, data_dir).locations)


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new sites, running totals and year-over-year growth per country and month, including empty months.

    Sites are counted in their `commissioned` month. `yearly_growth` is the number of new sites in the trailing
    12 months divided by the total before that period.
    """
    return monthly_growth(Dataset(spark, data_dir).locations)
