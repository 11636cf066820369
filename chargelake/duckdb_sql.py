"""Shared SQL fragments for the `duckdb_sql` modules.

Each package's `duckdb_sql` module holds reference implementations of its queries in DuckDB SQL,
written for clarity rather than scale. The tests compare the Spark results against them.
"""

RUN_TIME = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

SITES_CTE = """
sites AS (
    SELECT location_id AS site_id, * FROM charger_location WHERE source_location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_location_id ORDER BY location_id) = 1
),
located AS (
    SELECT * FROM sites
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
)"""

CONNECTOR_LOCATIONS_CTE = """
placed AS (
    SELECT c.*, l.source_location_id, l.country_code, l.county, l.city, l.commissioned
    FROM charger_connector c JOIN charger_evse e USING (evse_id) JOIN charger_location l USING (location_id)
)"""

VERSIONS_CTE = """
versions AS (
    SELECT *, statustype.title AS status, operatorinfo.title AS operator FROM poi_feed
    QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1
)"""

CHARGER_TYPE = """
CASE WHEN power_type IN ('AC (Single-Phase)', 'AC (Three-Phase)') THEN 'AC'
    WHEN power_type = 'DC' THEN 'DC' ELSE 'Unknown' END"""


def power_band(power_kw: str) -> str:
    return f"""
    CASE WHEN {power_kw} <= 7 THEN 'Slow (<= 7 kW)'
        WHEN {power_kw} <= 22 THEN 'Fast (> 7 kW and <= 22 kW)'
        WHEN {power_kw} <= 50 THEN 'Rapid (> 22 kW and <= 50 kW)' ELSE 'Ultra-Rapid (> 50 kW)' END"""


def location_status(status_title: str) -> str:
    return f"CASE WHEN {status_title} = 'Planned For Future Date' THEN 'PLANNED' ELSE 'ACTIVE' END"


def parse_date(text: str) -> str:
    return rf"CASE WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d') THEN TRY_CAST(left({text}, 10) AS DATE) END"


def haversine_km(left_alias: str, right_alias: str) -> str:
    return f"""(2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({left_alias}.latitude - {right_alias}.latitude) / 2), 2)
        + cos(radians({left_alias}.latitude)) * cos(radians({right_alias}.latitude))
        * pow(sin(radians({left_alias}.longitude - {right_alias}.longitude) / 2), 2)))))"""


def zone_lookup_cte(table: str, latitude: str, longitude: str) -> str:
    """Build a `zones` CTE of the table's points (`north`, `east`) inside a polygon, using brute-force ray casting."""
    return f"""
edges AS (
    SELECT polygon_id, zone_name, utc_offset_minutes, ring[i] AS p, ring[i % len(ring) + 1] AS q
    FROM (
        SELECT *, generate_subscripts(ring, 1) AS i FROM (
            SELECT polygon_id, zone_name, utc_offset_minutes,
                list_filter(unnest(rings), lambda v: v.lon IS NOT NULL AND v.lat IS NOT NULL) AS ring
            FROM tz_polygons))
),
zones AS (
    SELECT north, east, zone_name, utc_offset_minutes
    FROM (SELECT DISTINCT {latitude} AS north, {longitude} AS east FROM {table})
    JOIN edges ON north >= least(p.lat, q.lat) AND north < greatest(p.lat, q.lat)
    WHERE east < p.lon + (north - p.lat) * (q.lon - p.lon) / (q.lat - p.lat)
    GROUP BY north, east, polygon_id, zone_name, utc_offset_minutes HAVING count(*) % 2 = 1
    QUALIFY row_number() OVER (PARTITION BY north, east ORDER BY zone_name, polygon_id) = 1
)"""
