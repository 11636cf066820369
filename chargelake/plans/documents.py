"""Flatten nested site documents and rebuild them from flat rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
)

from chargelake.functions.charging import charge_point_count
from chargelake.operators.flatten import flatten, flatten_evenly
from chargelake.operators.staging import stage_with_metrics
from chargelake.plans.bronze import POSITION_COLUMN
from chargelake.sources.dataset import Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import Table


def fanout_per_site(documents: DataFrame) -> DataFrame:
    """Compute each site's bronze and EVSE row counts from array sizes, without flattening."""
    comment_fanout = expr(
        "aggregate(usercomments.tags, 0L, (total, tags) -> total + greatest(array_size(tags), 1))"
    )
    fanout = greatest(array_size("connections.id"), lit(1)) * greatest(
        comment_fanout, lit(1)
    )
    per_document = documents.select(
        "id",
        fanout.alias("flat_size"),
        charge_point_count("numberofpoints").alias("points"),
    )
    per_site = per_document.groupBy("id").agg(
        count("*").alias("documents"),
        F.sum("flat_size").alias("flat_rows"),
        F.max("flat_size").alias("largest_flat"),
        expr("sum(flat_size * points) AS evse_rows"),
    )
    staged = stage_with_metrics(per_site, total=F.sum("flat_rows"))
    return staged.rows.withColumn(
        "flat_share", col("flat_rows") / lit(staged.metrics["total"])
    )


def nest_sites(bronze: DataFrame) -> DataFrame:
    """Rebuild one nested document per site, resolving conflicting values by lowest row position.

    Each bronze row is unpivoted into site, connection and comment entities. These are deduplicated
    before grouping by site, so the duplicates introduced by flattening are never collected.
    """
    entities = bronze.selectExpr(
        "id",
        POSITION_COLUMN,
        """stack(3,
            'site', 0L, uuid, operatorinfo_title, NULL, NULL, NULL,
            'connection', connections_id, NULL, connections_connectiontype_title, connections_powerkw, NULL, NULL,
            'comment', usercomments_id, NULL, NULL, NULL, usercomments_rating, usercomments_tags
        ) AS (part, part_id, uuid, title, powerkw, rating, tag)""",
    ).filter("part_id IS NOT NULL")
    deduplicated = entities.groupBy("id", "part", "part_id").agg(
        min_by(struct("uuid", "title", "powerkw", "rating"), POSITION_COLUMN).alias(
            "value"
        ),
        sort_array(collect_set("tag")).alias("tags"),
    )
    connection = "struct(part_id AS id, value.title AS plug, value.powerkw AS powerkw)"
    comment = "struct(part_id AS id, value.rating AS rating, tags)"
    return deduplicated.groupBy("id").agg(
        expr("max(value.uuid) AS uuid"),
        expr("max(value.title) FILTER (WHERE part = 'site') AS operator"),
        expr(
            f"sort_array(collect_list({connection}) FILTER (WHERE part = 'connection')) AS connections"
        ),
        expr(
            f"sort_array(collect_list({comment}) FILTER (WHERE part = 'comment')) AS comments"
        ),
    )


def export_sites(lake: Lakehouse, bronze: DataFrame) -> Table:
    """Write the nested documents as JSON Lines, overwriting any previous export."""
    return lake.table("exports", "site_documents", file_format="json").replace(
        nest_sites(bronze)
    )


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all structs and arrays in the feed, regardless of its stored schema.

    Columns are named after their field path. Each delivery produces one row per combination of connection,
    comment and that comment's tags, and always at least one row.
    """
    return flatten_evenly(Dataset(spark, data_dir).read("poi_feed"))


def flatten_chosen_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct delivery and connection, with its array position. Comments are dropped."""
    deliveries = (
        Dataset(spark, data_dir)
        .feed.drop("usercomments")
        .dropDuplicates(["delivery_id"])
    )
    flattened = flatten(deliveries, arrays=["connections"], positions=True)
    key_cols = ["delivery_id", "connections_pos"]
    return flattened.select(
        *key_cols, *(name for name in flattened.columns if name not in key_cols)
    )


def flatten_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bronze and EVSE rows each site in the feed would produce, without running a load.

    Flattening cross-joins a site's arrays, so a few sites can dominate bronze. `flat_share` identifies them.
    """
    return fanout_per_site(Dataset(spark, data_dir).feed)


def renest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze as one nested JSON document per site and read the export back.

    Connections and comments are deduplicated and sorted by id. Those with a null id are dropped.
    """
    return export_sites(
        Lakehouse.temporary(spark), Dataset(spark, data_dir).bronze
    ).read()
