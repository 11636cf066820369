"""Transform bronze rows into locations, charge points (EVSEs) and connectors.

Each bronze row produces one location, with ids assigned in address order, and one EVSE per charge point, with ids
assigned in site order. Each connection id produces one connector, linked to the first EVSE that lists it.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, count, expr, lit

from chargelake import schemas
from chargelake.functions.charging import (
    SOURCE_NAME,
    derive_location_status,
    charge_point_count,
)
from chargelake.functions.ids import source_id
from chargelake.functions.times import instant, parse_iso_timestamp, parse_date_prefix
from chargelake.operators.merge import conform_to_schema
from chargelake.operators.numbering import RunningTotal
from chargelake.operators.parallel import repartition_by_workload, run_in_parallel
from chargelake.operators.reduce import first_per_key
from chargelake.operators.staging import Measured, stage_with_metrics
from chargelake.operators.zones import ZoneIndex
from chargelake.plans.bronze import POSITION_COLUMN
from chargelake.sources.dataset import Dataset

# The unique key of a bronze row, and the sort order used to assign location ids.
ROW_KEY = ("id", POSITION_COLUMN)
LOCATION_ORDER = ("addressinfo_id", *ROW_KEY)

# Direct mappings from silver columns to their bronze source columns.
COORDINATES = {"latitude": "addressinfo_latitude", "longitude": "addressinfo_longitude"}
LOCATION_FIELDS = {
    "source_location_id": "uuid",
    "name": "addressinfo_addressline1",
    "country_code": "addressinfo_country_isocode",
    "city": "addressinfo_town",
    "county": "addressinfo_stateorprovince",
    "postal_code": "addressinfo_postcode",
    **COORDINATES,
}
RATINGS = {
    "voltage": "connections_voltage",
    "amperage": "connections_amps",
    "power_kw": "connections_powerkw",
}
CONNECTOR_FIELDS = {
    "connector_id": "connections_id",
    "connector_type": "connections_connectiontype_title",
    "power_type": "connections_currenttype_title",
    **RATINGS,
}

# Predicates for ratings that overflow their target type: a 32-bit int, or decimal(7,2) after rounding.
# Spark treats NaN as larger than any other number, so NaN also counts as an overflow.
OVERFLOW_CONDITIONS = {
    "voltage": f"connections_voltage NOT BETWEEN {-(2**31)} AND {2**31 - 1}",
    "amperage": f"connections_amps NOT BETWEEN {-(2**31)} AND {2**31 - 1}",
    "power_kw": "abs(connections_powerkw) >= 99999.995D",
}

# The input columns each entity requires, in addition to the row key.
INPUT_COLUMNS = {
    "location": (
        "location_id",
        *LOCATION_FIELDS.values(),
        "addressinfo_addressline2",
        "statustype_title",
        "operatorinfo_title",
        "dateplanned",
        "created",
    ),
    "evse": (
        "location_id",
        "last_evse_id",
        "uuid",
        "numberofpoints",
        *COORDINATES.values(),
        "created",
    ),
    "connector": (
        "last_evse_id",
        "uuid",
        "numberofpoints",
        *CONNECTOR_FIELDS.values(),
        "created",
    ),
}

_POINTS_PER_CHUNK = 10_000


def with_ids(
    source: DataFrame | Measured,
    id_columns: Sequence[str] = ("location_id", "last_evse_id"),
) -> DataFrame:
    """Add the requested id columns: `location_id`, `last_evse_id` or both.

    `last_evse_id` is a running total of charge points, so all EVSE ids are allocated before any row is exploded.
    """
    df, row_count = (
        (source.rows, source.count)
        if isinstance(source, Measured)
        else (source, source.count())
    )
    builders = {
        "location_id": partial(
            RunningTotal.over_counted, df, row_count, LOCATION_ORDER
        ),
        "last_evse_id": partial(
            RunningTotal.over_counted,
            df,
            row_count,
            ROW_KEY,
            charge_point_count("numberofpoints"),
        ),
    }
    names = [name for name in builders if name in id_columns]
    for name, running_total in zip(
        names, run_in_parallel(df.sparkSession, *map(builders.get, names))
    ):
        df = running_total.add_to(df, name)
    return df


def numbered_bronze(bronze_df: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Assign ids to bronze rows and select the columns required by the given entities."""
    columns = list(
        dict.fromkeys(name for entity in entities for name in INPUT_COLUMNS[entity])
    )
    return with_ids(
        bronze_df.withColumn("created", parse_iso_timestamp("created_timestamp")),
        columns,
    ).select(*ROW_KEY, *columns)


def explode_charge_points(
    df: DataFrame, task_key: str, keep_empty: bool = False
) -> DataFrame:
    """Explode to one row per charge point, adding `point_no` and `source_evse_id`.

    Each row's `points` are first split into chunks, with `run` holding the chunk's first point number. To avoid skew,
    the chunks are repartitioned by the SQL expression `task_key`, which spreads a very large site across tasks.
    """
    explode_fn = "explode_outer" if keep_empty else "explode"
    counted_df = df.withColumn("points", charge_point_count("numberofpoints"))
    chunks_df = counted_df.selectExpr(
        "*",
        f"{explode_fn}(IF(points > 0, sequence(1L, points, {_POINTS_PER_CHUNK}), NULL)) AS run",
    )
    repartitioned_df = repartition_by_workload(chunks_df, expr(task_key))
    points_df = repartitioned_df.selectExpr(
        "*",
        f"{explode_fn}(sequence(run, least(points, run + {_POINTS_PER_CHUNK - 1}))) AS point_no",
    )
    return points_df.withColumn("source_evse_id", source_id("uuid", "point_no"))


def explode_with_evse_ids(
    numbered_df: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Explode numbered rows into charge points with an `evse_id`, balancing tasks by id range, not input row count."""
    points_df = explode_charge_points(
        numbered_df,
        f"coalesce((last_evse_id - points + run) DIV {_POINTS_PER_CHUNK}, id)",
        keep_empty,
    )
    return points_df.withColumn("evse_id", expr("last_evse_id - points + point_no"))


def deduplicate_connections(bronze_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest EVSE id for each connection id.

    Null connection ids form a single group. Rows without charge points are excluded.
    """
    return first_per_key(
        bronze_df.filter(charge_point_count("numberofpoints") > 0),
        ["connections_id"],
        ROW_KEY,
    )


def location_rows(
    numbered_df: DataFrame, zones: ZoneIndex | None, run_time: datetime
) -> DataFrame:
    """Build one location per numbered bronze row. The time zone is null if `zones` is None."""
    column_exprs = {
        "location_id": "location_id",
        "location_type": lit("PUBLIC"),
        "address": concat(
            "addressinfo_addressline1", lit(" "), "addressinfo_addressline2"
        ),
        "timezone": "timezone" if zones else lit(None),
        "status": derive_location_status("statustype_title"),
        "operator": "operatorinfo_title",
        "owning_company": "operatorinfo_title",
        "commissioned": parse_date_prefix("dateplanned"),
    }
    enriched_df = (
        zones.with_timezone(numbered_df, *COORDINATES.values())
        if zones
        else numbered_df
    )
    return conform_to_schema(
        enriched_df,
        schemas.LOCATION,
        LOCATION_FIELDS | column_exprs | audit_columns(run_time),
    )


def evse_rows(numbered_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build one EVSE per charge point of each numbered bronze row."""
    id_exprs = {name: name for name in ("evse_id", "location_id", "source_evse_id")}
    return conform_to_schema(
        explode_with_evse_ids(numbered_df),
        schemas.EVSE,
        id_exprs | COORDINATES | audit_columns(run_time),
    )


def connector_rows(connections_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build one connector per numbered row from `deduplicate_connections`. Ratings that overflow become null."""
    id_exprs = {
        "evse_id": expr("last_evse_id + 1") - charge_point_count("numberofpoints"),
        "source_connector_id": source_id("uuid", POSITION_COLUMN),
    }
    return conform_to_schema(
        connections_df,
        schemas.CONNECTOR,
        CONNECTOR_FIELDS | id_exprs | audit_columns(run_time),
    )


def find_overflowing_ratings(connections_df: DataFrame) -> DataFrame:
    """Return `connector_id`, `column_name` and `value` for each rating that overflows its connector column.

    Expects the output of `deduplicate_connections`.
    """
    overflow_df = connections_df.filter(" OR ".join(OVERFLOW_CONDITIONS.values()))
    stack_args = ", ".join(
        f"'{name}', IF({OVERFLOW_CONDITIONS[name]}, double({source}), NULL)"
        for name, source in RATINGS.items()
    )
    unpivoted_df = overflow_df.selectExpr(
        "connections_id AS connector_id",
        f"stack({len(RATINGS)}, {stack_args}) (column_name, value)",
    )
    return unpivoted_df.filter("value IS NOT NULL")


def audit_columns(run_time: datetime) -> dict[str, Column | str]:
    """Return the source and load timestamp columns for silver rows. The input rows must have a `created` column."""
    run_timestamp = instant(run_time)
    return {
        "source": lit(SOURCE_NAME),
        "created": "created",
        "modified": run_timestamp,
        "processed": run_timestamp,
    }


def site_keys(bronze_df: DataFrame) -> DataFrame:
    """Assign dense ids per site and charge point rather than per flattened row. Sites without points are kept."""
    sites_df = first_per_key(
        bronze_df.select(*LOCATION_ORDER, "uuid", "numberofpoints"),
        ["id"],
        [POSITION_COLUMN],
    )
    points_df = explode_with_evse_ids(
        with_ids(stage_with_metrics(sites_df)), keep_empty=True
    )
    return points_df.select(
        "id", "point_no", "location_id", "evse_id", "source_evse_id"
    )


def distinct_locations(bronze_df: DataFrame) -> DataFrame:
    """Return the distinct location records in bronze, each with its source row count."""
    fields = (expr(f"{source} AS {name}") for name, source in LOCATION_FIELDS.items())
    status = derive_location_status("statustype_title").alias("status")
    operator = expr("operatorinfo_title AS operator")
    return bronze_df.groupBy(*fields, status, operator).agg(count("*").alias("copies"))


def site_grain_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate location and EVSE keys at site and charge point grain.

    Silver assigns ids to flattened rows, so a site with many comments appears as many stations. These keys
    count each site once, using its first bronze row.
    """
    return site_keys(Dataset(spark, data_dir).bronze)


def distinct_location_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze to its distinct location records.

    `copies` counts the flattened rows for each record. A site with conflicting rows appears once per variant.
    """
    return distinct_locations(Dataset(spark, data_dir).bronze)


def timezone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored location's time zone from its coordinates.

    A point outside all polygons, or without valid coordinates, gets the string 'None'.
    """
    dataset = Dataset(spark, data_dir)
    coordinates_df = dataset.locations.select("location_id", *COORDINATES)
    return (
        ZoneIndex.build(dataset.polygons)
        .with_timezone(coordinates_df, *COORDINATES)
        .select("location_id", "timezone")
    )
