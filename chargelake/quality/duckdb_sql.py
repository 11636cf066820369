"""DuckDB reference queries that give the expected audit and cleansing results for the tests."""

from chargelake.duckdb_sql import parse_date, zone_lookup_cte
from chargelake.plans.bronze import DECLARED_COLUMNS, POSITION_COLUMN
from chargelake.plans.duckdb_sql import NUMBERED

BRONZE_VALIDATION = f"""
SELECT id, connections_num_of_points, concat_ws(',',
    CASE WHEN coalesce(uuid, '') = '' THEN 'uuid' END,
    CASE WHEN addressinfo_latitude IS NULL OR addressinfo_longitude IS NULL
        OR abs(addressinfo_latitude) > 90 OR abs(addressinfo_longitude) > 180
        OR (addressinfo_latitude = 0 AND addressinfo_longitude = 0) THEN 'coordinates' END,
    CASE WHEN numberofpoints < 1 THEN 'points' END,
    CASE WHEN dateplanned IS NOT NULL AND {parse_date("dateplanned")} IS NULL THEN 'date' END,
    CASE WHEN connections_id IS NULL THEN 'connector_id' END,
    CASE WHEN connections_voltage NOT BETWEEN -2147483648 AND 2147483647
        OR connections_amps NOT BETWEEN -2147483648 AND 2147483647
        OR abs(connections_powerkw) >= 99999.995 THEN 'overflow' END) AS reasons
FROM bronze_poi WHERE reasons != ''"""


def _column_profile_sql(name: str, kind: str) -> str:
    string_stats = (
        f"count(*) FILTER ({name} = ''), max(length({name}))"
        if kind == "string"
        else "NULL, NULL"
    )
    finite_values = f"({name}::DOUBLE) FILTER (isfinite({name}::DOUBLE))"
    numeric_stats = (
        f"min{finite_values}, max{finite_values}"
        if kind in ("bigint", "double")
        else "NULL, NULL"
    )
    counts = f"count(*), count(*) - count({name}), count(DISTINCT {name})"
    return f"SELECT '{name}', {counts}, {string_stats}, {numeric_stats} FROM bronze_poi"


_BRONZE_COLUMNS = {
    field.name: field.dataType.simpleString() for field in DECLARED_COLUMNS
} | {
    POSITION_COLUMN: "bigint",
    "source_name": "string",
    "created_timestamp": "string",
    "ingest_timestamp": "timestamp",
    "storage_path": "string",
}

BRONZE_COLUMN_PROFILE = f"""
SELECT * FROM ({" UNION ALL ".join(_column_profile_sql(*column) for column in _BRONZE_COLUMNS.items())})
    AS profile(column_name, row_count, null_count, distinct_count, empty_count, max_length, min_value, max_value)"""

CONNECTOR_CONFLICTS = """
SELECT connections_id, count(*) AS flat_rows,
    count(DISTINCT (id, connections_voltage, connections_amps, connections_powerkw,
        connections_connectiontype_title, connections_currenttype_title)) AS variants,
    count(DISTINCT id) AS sites, min(id) AS lowest_site, max(id) AS highest_site
FROM bronze_poi WHERE connections_id IS NOT NULL GROUP BY connections_id HAVING variants > 1"""

CONNECTOR_LOSS_REPORT = """
WITH judged AS (
    SELECT id, connections_id,
        bool_or(coalesce(numberofpoints, 1) >= 1) OVER (PARTITION BY id, connections_id) AS eligible,
        min(CASE WHEN coalesce(numberofpoints, 1) >= 1 THEN id END) OVER (PARTITION BY connections_id) AS owner
    FROM bronze_poi
)
SELECT id, count(DISTINCT connections_id) AS listed,
    count(DISTINCT connections_id) FILTER (owner = id) AS loaded,
    count(DISTINCT connections_id) FILTER (NOT eligible) AS lost_no_points,
    count(DISTINCT connections_id) FILTER (eligible AND owner != id) AS lost_to_other_site,
    count(*) FILTER (connections_id IS NULL) AS rows_without_id
FROM judged GROUP BY id"""

_FAILURES = {
    "location_without_evse": "location_id NOT IN (SELECT location_id FROM charger_evse)",
    "location_repeated_source": """source_location_id IS NOT NULL
        AND location_id > min(location_id) OVER (PARTITION BY source_location_id)""",
    "evse_without_location": "location_id NOT IN (SELECT location_id FROM charger_location)",
    "evse_repeated_source": "evse_id > min(evse_id) OVER (PARTITION BY source_evse_id)",
    "evse_without_connector": "evse_id NOT IN (SELECT evse_id FROM charger_connector)",
    "connector_without_evse": "evse_id NOT IN (SELECT evse_id FROM charger_evse)",
    "connector_null_id": "connector_id IS NULL",
    "connector_repeated_id": "connector_id IS NOT NULL AND processed < max(processed) OVER (PARTITION BY connector_id)",
}

SILVER_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failing_rows
    FROM (SELECT {condition} AS fails FROM charger_{name.split("_")[0]})"""
    for name, condition in _FAILURES.items()
)

GOLD_JOIN_COMPARISON = """
SELECT country_code, county, count(*) FILTER (is_direct) AS direct_count, count(*) FILTER (NOT is_direct) AS true_count,
    count(*) FILTER (same_site) AS same_site_count
FROM (
    SELECT country_code, county, true AS is_direct, false AS same_site
    FROM charger_connector JOIN charger_location ON location_id = evse_id
    UNION ALL
    SELECT t.country_code, t.county, false, d.source_location_id = t.source_location_id
    FROM charger_connector c JOIN charger_evse e USING (evse_id) JOIN charger_location t USING (location_id)
    LEFT JOIN charger_location d ON d.location_id = c.evse_id)
GROUP BY ALL"""

LOCATION_ID_DRIFT = f"""
WITH {NUMBERED}
SELECT location_id, source_location_id AS stored_uuid, uuid AS loaded_uuid,
    CASE WHEN s.location_id IS NULL THEN 'inserted' WHEN n.location_id IS NULL THEN 'stale'
        WHEN source_location_id IS NOT DISTINCT FROM uuid THEN 'same_site' ELSE 'other_site' END AS outcome,
    coalesce(evses, 0) AS evse_rows
FROM charger_location s FULL JOIN numbered n USING (location_id)
LEFT JOIN (SELECT location_id, count(*) AS evses FROM charger_evse GROUP BY 1) USING (location_id)"""

COORDINATE_REPAIR = f"""
WITH readings AS (
    SELECT location_id, 1 AS attempt, 'as_is' AS repair, latitude, longitude FROM charger_location
    UNION ALL SELECT location_id, 2, 'swapped', longitude, latitude FROM charger_location
    UNION ALL SELECT location_id, 3, 'sign_flipped', latitude, -longitude FROM charger_location
    UNION ALL SELECT location_id, 4, 'unresolved', latitude, longitude FROM charger_location
),
{zone_lookup_cte("readings", "latitude", "longitude")}
SELECT location_id, repair, latitude, longitude, coalesce(zone_name, 'None') AS timezone
FROM readings LEFT JOIN zones ON north = latitude AND east = longitude
WHERE zone_name IS NOT NULL OR repair = 'unresolved'
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY attempt) = 1"""

OPERATOR_NAME_CLEANUP = r"""
WITH spellings AS (
    SELECT operator, count(DISTINCT source_location_id) AS sites, regexp_replace(
        trim(regexp_replace(lower(nfc_normalize(operator)), '[^\p{L}\p{Nd}]+', ' ', 'g')), ' (inc|llc|ltd)$', ''
    ) AS match_key
    FROM charger_location WHERE operator IS NOT NULL GROUP BY operator
)
SELECT operator, match_key,
    CASE WHEN match_key != '' THEN first(operator) OVER (PARTITION BY match_key ORDER BY sites DESC, operator) END
        AS canonical_name,
    sites
FROM spellings"""

POWER_IMPUTATION = """
WITH judged AS (
    SELECT *, CASE WHEN power_kw > 0 THEN 'stated' WHEN voltage > 0 AND amperage > 0 THEN 'electrical'
        WHEN usual IS NOT NULL THEN 'median' ELSE 'none' END AS method
    FROM charger_connector LEFT JOIN (
        SELECT connector_type, median(power_kw::DOUBLE) AS usual FROM charger_connector WHERE power_kw > 0 GROUP BY 1
    ) USING (connector_type)
)
SELECT connector_id, processed, CASE method WHEN 'stated' THEN power_kw::DOUBLE WHEN 'median' THEN usual
    WHEN 'electrical' THEN voltage::DOUBLE * amperage / 1000 * if(power_type = 'AC (Three-Phase)', sqrt(3), 1)
    END AS filled_kw, method
FROM judged"""
