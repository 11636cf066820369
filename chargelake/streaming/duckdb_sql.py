"""DuckDB reference queries for tests: the expected output of each streaming job after processing the full feed."""

from chargelake.duckdb_sql import (
    VERSIONS_CTE,
    power_band,
    location_status,
    zone_lookup_cte,
)

_NEWEST = f"""
{VERSIONS_CTE},
newest AS (FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, delivery_id DESC) = 1)"""

STREAM_DEDUP = f"WITH {VERSIONS_CTE} SELECT delivery_id, id, fetched_at, received_at, status FROM versions"

STREAM_DAILY_ACTIVITY = f"""
WITH {VERSIONS_CTE}
SELECT timezone('UTC', fetched_at)::DATE AS day, addressinfo.country.isocode AS country_code,
    count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
    count(DISTINCT id) FILTER (NOT is_late) AS sites,
    count(*) FILTER (NOT is_late AND status = 'Planned For Future Date') AS planned
FROM (SELECT *, received_at > fetched_at + INTERVAL 48 HOUR AS is_late FROM versions) GROUP BY ALL"""

STREAM_SITE_UPSERT = f"""
WITH {_NEWEST}
SELECT id, delivery_id, fetched_at, uuid, numberofpoints, addressinfo.country.isocode AS country_code,
    addressinfo.stateorprovince AS county, addressinfo.town AS city, addressinfo.latitude AS latitude,
    addressinfo.longitude AS longitude, operator, {location_status("status")} AS status,
    coalesce(len(connections), 0)::INT AS connection_count
FROM newest"""

STREAM_POWER_BANDS = f"""
WITH {_NEWEST}
SELECT county, {power_band("plug.powerkw")} AS power_category, count(*) AS charger_count
FROM (
    SELECT addressinfo.stateorprovince AS county, unnest(connections) AS plug
    FROM newest WHERE addressinfo.country.isocode = 'US')
WHERE plug IS NOT NULL GROUP BY ALL"""

STREAM_NEW_SITES = f"""
WITH unknown AS (
    SELECT poi_feed.* FROM poi_feed ANTI JOIN charger_location ON uuid = source_location_id WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY fetched_at, delivery_id) = 1
),
{zone_lookup_cte("unknown", "addressinfo.latitude", "addressinfo.longitude")}
SELECT uuid, id, fetched_at AS first_seen_at, operatorinfo.title AS operator, coalesce(zone_name, 'None') AS timezone
FROM unknown LEFT JOIN zones ON north = addressinfo.latitude AND east = addressinfo.longitude"""

SITE_HISTORY = f"""
WITH {VERSIONS_CTE},
lasting AS (FROM versions QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY delivery_id DESC) = 1),
starts AS (
    FROM lasting QUALIFY struct_pack(status, operator, numberofpoints)
        IS DISTINCT FROM lag(struct_pack(status, operator, numberofpoints)) OVER (PARTITION BY id ORDER BY fetched_at)
)
SELECT id, row_number() OVER site AS period_no, status, operator, numberofpoints, fetched_at AS valid_from,
    lead(fetched_at) OVER site AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW site AS (PARTITION BY id ORDER BY fetched_at)"""

STREAM_OUTAGES = f"""
WITH {VERSIONS_CTE},
ranked AS (
    SELECT id, delivery_id, fetched_at, status, status IS NOT DISTINCT FROM 'Operational' AS up,
        row_number() OVER (PARTITION BY id ORDER BY fetched_at, delivery_id) AS place
    FROM versions
)
SELECT delivery_id AS start_delivery_id, id, fetched_at AS started_at,
    min(CASE WHEN up THEN fetched_at END) OVER onwards AS ended_at, status AS first_status,
    coalesce(min(CASE WHEN up THEN place END) OVER onwards, max(place) OVER onwards + 1) - place AS down_versions
FROM ranked
WINDOW onwards AS (PARTITION BY id ORDER BY place DESC)
QUALIFY NOT up AND lead(up) OVER onwards"""

STREAM_EDIT_SESSIONS = f"""
WITH {VERSIONS_CTE},
flagged AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) + INTERVAL 30 MINUTE AS after_gap
    FROM versions
)
SELECT id, min(fetched_at) AS started_at, max(fetched_at) AS last_at, count(*) AS deliveries,
    count(DISTINCT status) AS statuses
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY fetched_at) AS gaps FROM flagged)
GROUP BY id, gaps"""
