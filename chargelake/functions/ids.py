"""Source IDs for EVSEs and connectors, formatted as `<site UUID>-<number>`."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Placeholder for a null site UUID.
MISSING_UUID = "None"


def _source_id_sql(uuid_col: str, number_col: str) -> str:
    return f"concat(coalesce({uuid_col}, '{MISSING_UUID}'), '-', CAST({number_col} AS STRING))"


def source_id(uuid_col: str, number_col: str) -> Column:
    """Build an EVSE or connector source ID from the site UUID and number columns."""
    return expr(_source_id_sql(uuid_col, number_col))


def register_id_functions(spark: SparkSession) -> None:
    """Register `create_source_evse_ids(uuid, points)` and `create_source_connector_ids(uuid, number)`.

    Both are SQL UDFs, which the optimiser inlines; no Python worker is involved.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION create_source_evse_ids(site_uuid STRING, points BIGINT)
        RETURNS ARRAY<STRING>
        RETURN CASE
            WHEN points < 1 THEN array()
            ELSE transform(sequence(1L, coalesce(points, 1L)), point -> {_source_id_sql("site_uuid", "point")})
        END
        """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION create_source_connector_ids(site_uuid STRING, number BIGINT)
        RETURNS ARRAY<STRING>
        RETURN array({_source_id_sql("site_uuid", "number")})
        """)
