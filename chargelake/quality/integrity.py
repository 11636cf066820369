"""Key and referential integrity audits for the silver tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by

from chargelake.network import Network
from chargelake.operators.hot_keys import HotKeys
from chargelake.plans.entities import with_ids
from chargelake.sources.dataset import Dataset


def _build_check_results(totals: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per check, given SQL expressions for each group's checked and failing row counts."""
    check_structs = (
        f"""struct('{name}' AS check_name,
            coalesce(sum({checked_sql}), 0) AS checked_rows, coalesce(sum({failing_sql}), 0) AS failing_rows)"""
        for name, (checked_sql, failing_sql) in checks.items()
    )
    return totals.selectExpr(f"array({', '.join(check_structs)}) AS checks").selectExpr(
        "inline(checks)"
    )


def _check_referential_integrity(
    parent_name: str, parent_df: DataFrame, child_name: str, child_df: DataFrame
) -> DataFrame:
    """Count childless parent rows and orphaned child rows, using one aggregation by key instead of two joins."""
    key = f"{parent_name}_id"
    tagged_keys = parent_df.selectExpr(key, "true AS is_parent").union(
        child_df.selectExpr(key, "false")
    )
    key_counts = tagged_keys.groupBy(key).agg(
        expr("count_if(is_parent) AS parents"),
        expr("count_if(NOT is_parent) AS children"),
    )
    checks = {
        f"{parent_name}_without_{child_name}": (
            "parents",
            "IF(children = 0, parents, 0)",
        ),
        f"{child_name}_without_{parent_name}": (
            "children",
            "IF(parents = 0, children, 0)",
        ),
    }
    return _build_check_results(key_counts, **checks)


def _check_duplicates(check_name: str, df: DataFrame, key: str) -> DataFrame:
    return _build_check_results(
        df.groupBy(key).count(),
        **{check_name: ("count", f"IF({key} IS NULL, 0, count - 1)")},
    )


def _check_connector_ids(connectors: DataFrame) -> DataFrame:
    """Count connector rows with a null ID and rows superseded by a later load of the same ID."""
    load_counts_by_id = (
        connectors.groupBy("connector_id", "processed").count().groupBy("connector_id")
    )
    return _build_check_results(
        load_counts_by_id.agg(
            F.sum("count").alias("copies"), max_by("count", "processed").alias("latest")
        ),
        connector_null_id=("copies", "IF(connector_id IS NULL, copies, 0)"),
        connector_repeated_id=(
            "copies",
            "IF(connector_id IS NULL, 0, copies - latest)",
        ),
    )


def integrity_audit(network: Network) -> DataFrame:
    """Return the checked and failing row counts for each key and referential integrity check."""
    results = (
        _check_referential_integrity(
            "location", network.locations, "evse", network.evses
        ),
        _check_referential_integrity(
            "evse", network.evses, "connector", network.connectors
        ),
        _check_duplicates(
            "location_repeated_source", network.locations, "source_location_id"
        ),
        _check_duplicates("evse_repeated_source", network.evses, "source_evse_id"),
        _check_connector_ids(network.connectors),
    )
    return reduce(DataFrame.union, results)


def compare_gold_joins(network: Network) -> DataFrame:
    """Compare connector counts per state from the gold views' direct ID join with those from joining through EVSEs.

    Locations and EVSEs use a sort-merge join hint. Spark estimates the selected columns' size from their share of
    the compressed files, so without the hint it would treat millions of rows as small enough to broadcast.
    """
    place_sql = "struct(country_code, county, source_location_id) AS place"
    places = network.locations.selectExpr("location_id", place_sql).hint("merge")
    per_evse = network.connectors.groupBy("evse_id").agg(count("*").alias("connectors"))
    evses = network.evses.select("evse_id", "location_id").hint("merge")
    joined = per_evse.join(places.toDF("evse_id", "direct"), "evse_id", "left").join(
        evses, "evse_id", "left"
    )
    with_evse = HotKeys.find(evses, ["location_id"]).look_up(
        joined.filter("location_id IS NOT NULL"), places, "inner"
    )
    same_site_sql = (
        "IF(place.source_location_id = direct.source_location_id, connectors, 0)"
    )
    direct_counts = joined.filter("direct IS NOT NULL").selectExpr(
        "direct AS place", "connectors AS direct_count"
    )
    true_counts = with_evse.selectExpr(
        "place", "connectors AS true_count", f"{same_site_sql} AS same_site_count"
    )
    by_state = direct_counts.unionByName(true_counts, allowMissingColumns=True).groupBy(
        "place.country_code", "place.county"
    )
    count_columns = ("direct_count", "true_count", "same_site_count")
    return by_state.agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    )


def preview_location_merge(
    bronze: DataFrame, locations: DataFrame, evses: DataFrame
) -> DataFrame:
    """Return the outcome a location load would have for each ID: 'inserted', 'stale', 'same_site' or 'other_site'.

    Location IDs are row numbers, so a new source row reassigns subsequent IDs to other sites.
    """
    incoming = with_ids(bronze, ["location_id"]).selectExpr(
        "location_id", "uuid AS loaded_uuid", "true AS is_loaded"
    )
    stored = locations.selectExpr(
        "location_id", "source_location_id AS stored_uuid", "true AS is_stored"
    )
    joined = stored.join(incoming, "location_id", "full").join(
        evses.groupBy("location_id").count(), "location_id", "left"
    )
    return joined.selectExpr(
        "location_id",
        "stored_uuid",
        "loaded_uuid",
        """CASE WHEN is_stored IS NULL THEN 'inserted' WHEN is_loaded IS NULL THEN 'stale'
            WHEN stored_uuid <=> loaded_uuid THEN 'same_site' ELSE 'other_site' END AS outcome""",
        "coalesce(count, 0) AS evse_rows",
    )


def silver_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight key and referential integrity checks on the location, EVSE and connector tables.

    The checks count childless parents, orphaned children, duplicate source IDs, and null or superseded
    connector IDs. A row can fail more than one check.
    """
    return integrity_audit(Network.read(spark, data_dir))


def gold_join_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gold views' direct ID join with the location-EVSE-connector hierarchy, per state.

    `direct_count` is what the views report, `true_count` joins each connector through its EVSE, and
    `same_site_count` is the number of connectors for which both joins resolve to the same site.
    """
    return compare_gold_joins(Network.read(spark, data_dir))


def location_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the location merge to find stored IDs that would be reassigned to another site or become stale.

    `evse_rows` is the number of stored EVSEs that reference each ID. No table is modified.
    """
    dataset = Dataset(spark, data_dir)
    return preview_location_merge(dataset.bronze, dataset.locations, dataset.evses)
