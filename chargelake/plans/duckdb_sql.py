"""DuckDB reference queries that define the expected output of the layer jobs in tests."""

from chargelake.duckdb_sql import (
    CHARGER_TYPE,
    RUN_TIME,
    parse_date,
    power_band,
    location_status,
    zone_lookup_cte,
)

_RESPONSES = """
judged AS (
    SELECT *, CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN NOT coalesce(json_valid(body), false) THEN 'bad_body'
        WHEN json_type(body) != 'ARRAY' THEN 'bad_body'
        WHEN len(list_filter(json_type(body, '$[*]'), lambda kind: kind != 'OBJECT')) > 0 THEN 'bad_body' END AS reason
    FROM api_responses
)"""

LANDING_QUARANTINE = f"""
WITH {_RESPONSES}
SELECT response_id, run_at, country_code, status_code, reason, length(body)::INT AS body_length
FROM judged WHERE reason IS NOT NULL"""

RESPONSE_AUDIT = f"""
WITH {_RESPONSES},
listed AS (SELECT *, CASE WHEN reason IS NULL THEN json_extract(body, '$[*]') ELSE [] END AS documents FROM judged)
SELECT run_at, country_code, count(*) AS responses,
    count(*) FILTER (reason = 'bad_status') AS bad_status,
    count(*) FILTER (reason = 'bad_body') AS bad_body,
    count(*) FILTER (reason IS NULL) AS accepted,
    accepted - count(DISTINCT body) FILTER (reason IS NULL) AS repeated_bodies,
    sum(len(documents))::BIGINT AS documents,
    list_unique(flatten(list(list_transform(documents, lambda d:
        CASE WHEN json_type(d, '$.ID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(d ->> 'ID' AS BIGINT) END
    ))))::BIGINT AS sites
FROM listed GROUP BY run_at, country_code"""

NUMBERED = """
numbered AS (
    SELECT *, TRY_CAST(created_timestamp AS TIMESTAMPTZ) AS created,
        row_number() OVER (ORDER BY addressinfo_id NULLS FIRST, id, connections_num_of_points) AS location_id
    FROM bronze_poi
),
points AS (
    SELECT *, row_number() OVER (ORDER BY id, connections_num_of_points, point_no) AS evse_id
    FROM (SELECT *, unnest(generate_series(1, coalesce(numberofpoints, 1))) AS point_no FROM numbered)
)"""

_LOCATIONS = f"""
{zone_lookup_cte("bronze_poi", "addressinfo_latitude", "addressinfo_longitude")},
loaded_location AS (
    SELECT location_id, uuid AS source_location_id, 'PUBLIC' AS location_type, addressinfo_addressline1 AS name,
        addressinfo_country_isocode AS country_code,
        addressinfo_addressline1 || ' ' || addressinfo_addressline2 AS address,
        addressinfo_town AS city, addressinfo_stateorprovince AS county, addressinfo_postcode AS postal_code,
        addressinfo_latitude AS latitude, addressinfo_longitude AS longitude, coalesce(zone_name, 'None') AS timezone,
        {location_status("statustype_title")} AS status,
        operatorinfo_title AS operator, operatorinfo_title AS owning_company, 'REGISTRY_API' AS source,
        created, {RUN_TIME} AS modified, {RUN_TIME} AS processed, {parse_date("dateplanned")} AS commissioned
    FROM numbered LEFT JOIN zones ON north = addressinfo_latitude AND east = addressinfo_longitude
),
merged_location AS (
    SELECT * FROM charger_location ANTI JOIN loaded_location USING (location_id)
    UNION ALL BY NAME SELECT * FROM loaded_location
)"""

_EVSES = f"""
loaded_evse AS (
    SELECT evse_id, location_id, 'REGISTRY_API' AS source, coalesce(uuid, 'None') || '-' || point_no AS source_evse_id,
        addressinfo_latitude AS latitude, addressinfo_longitude AS longitude,
        created, {RUN_TIME} AS modified, {RUN_TIME} AS processed
    FROM points
),
merged_evse AS (
    SELECT * FROM charger_evse ANTI JOIN loaded_evse USING (evse_id) UNION ALL BY NAME SELECT * FROM loaded_evse
)"""

_CONNECTORS = f"""
loaded_connector AS (
    SELECT connections_id AS connector_id, evse_id, 'REGISTRY_API' AS source,
        coalesce(uuid, 'None') || '-' || connections_num_of_points AS source_connector_id,
        connections_connectiontype_title AS connector_type, connections_currenttype_title AS power_type,
        TRY_CAST(connections_voltage AS INT) AS voltage, TRY_CAST(connections_amps AS INT) AS amperage,
        TRY_CAST(connections_powerkw::VARCHAR AS DECIMAL(7, 2)) AS power_kw,
        created, {RUN_TIME} AS modified, {RUN_TIME} AS processed
    FROM points QUALIFY row_number() OVER (PARTITION BY connections_id ORDER BY evse_id) = 1
),
merged_connector AS (
    SELECT * FROM charger_connector ANTI JOIN loaded_connector USING (connector_id)
    UNION ALL BY NAME SELECT l.* FROM loaded_connector l LEFT JOIN charger_connector USING (connector_id)
)"""

SILVER_LOCATION_LOAD = f"WITH {NUMBERED}, {_LOCATIONS} SELECT * FROM merged_location"
SILVER_EVSE_LOAD = f"WITH {NUMBERED}, {_EVSES} SELECT * FROM merged_evse"
SILVER_CONNECTOR_LOAD = f"WITH {NUMBERED}, {_CONNECTORS} SELECT * FROM merged_connector"

UNFIT_CONNECTOR_RATINGS = " UNION ALL ".join(
    f"""SELECT connections_id AS connector_id, '{name}' AS column_name, {source}::DOUBLE AS value
    FROM bronze_poi WHERE coalesce(numberofpoints, 1) > 0
    QUALIFY row_number() OVER (PARTITION BY connections_id ORDER BY id, connections_num_of_points) = 1
        AND {source} IS NOT NULL AND TRY_CAST({source}::VARCHAR AS {target_type}) IS NULL"""
    for name, source, target_type in (
        ("voltage", "connections_voltage", "INT"),
        ("amperage", "connections_amps", "INT"),
        ("power_kw", "connections_powerkw", "DECIMAL(7, 2)"),
    )
)

SILVER_FIRST_LOAD = f"""
WITH {NUMBERED}, {_LOCATIONS}, {_EVSES}, {_CONNECTORS}
SELECT location_id, source_location_id, timezone, count(DISTINCT e.evse_id) AS evse_count,
    min(e.evse_id) AS first_evse_id, count(c.evse_id) AS connector_count
FROM loaded_location LEFT JOIN loaded_evse e USING (location_id) LEFT JOIN loaded_connector c ON c.evse_id = e.evse_id
GROUP BY ALL"""

SILVER_SQL_RECHECK = f"""
WITH merged AS ({SILVER_LOCATION_LOAD}), {zone_lookup_cte("merged", "latitude", "longitude")},
{NUMBERED}, {_EVSES}, {_CONNECTORS},
checked AS (
    SELECT 'location' AS entity, processed, timezone IS DISTINCT FROM coalesce(zone_name, 'None') AS fails
    FROM merged LEFT JOIN zones ON north = latitude AND east = longitude
    UNION ALL
    SELECT 'evse', processed, source_evse_id NOT IN (SELECT coalesce(uuid, 'None') || '-' || point_no FROM points)
    FROM merged_evse
    UNION ALL
    SELECT 'connector', processed,
        source_connector_id NOT IN (SELECT coalesce(uuid, 'None') || '-' || connections_num_of_points FROM bronze_poi)
    FROM merged_connector
)
SELECT entity, processed, count(*) AS checked_rows, count(*) FILTER (fails IS NOT false) AS failing_rows
FROM checked GROUP BY ALL"""


def _timezones_sql(table: str, key: str) -> str:
    return f"""
    WITH {zone_lookup_cte(table, "latitude", "longitude")}
    SELECT {key}, coalesce(zone_name, 'None') AS timezone
    FROM {table} LEFT JOIN zones ON north = latitude AND east = longitude"""


TIMEZONE_LOOKUP = _timezones_sql("charger_location", "location_id")
SQL_TIMEZONE_FUNCTION = _timezones_sql("charger_evse", "evse_id")


def _gold_view_queries(prefix: str, country: str = "US") -> dict[str, tuple[str, str]]:
    """Map each gold view name to its query over the `<prefix>_*` tables and its main count column."""
    join_sql = f"{prefix}_connector c JOIN {prefix}_location l ON l.location_id = c.evse_id AND country_code = '{country}'"
    return {
        "gold_count_by_state": (
            f"SELECT county, city, count(*) AS charger_count, {CHARGER_TYPE} AS charger_type FROM {join_sql} GROUP BY ALL",
            "charger_count",
        ),
        "gold_count_by_power_details": (
            f"""SELECT {power_band("power_kw")} AS power_category, count(*) AS charger_count, county, operator
            FROM {join_sql} JOIN {prefix}_evse e ON e.evse_id = c.evse_id GROUP BY ALL""",
            "charger_count",
        ),
        "gold_count_by_power": (
            f"SELECT {power_band('power_kw')} AS power_category, count(*) AS charger_count FROM {join_sql} GROUP BY ALL",
            "charger_count",
        ),
        "gold_commissioned_over_time": (
            f"""SELECT timezone('UTC', date_trunc('month', commissioned)::TIMESTAMP) AS month,
                count(*) AS charging_stations_count
            FROM {prefix}_location WHERE country_code = '{country}' AND commissioned IS NOT NULL
            GROUP BY 1 ORDER BY 1""",
            "charging_stations_count",
        ),
        "gold_kpis": (
            f"""SELECT count(DISTINCT location_id) AS total_charging_stations,
                avg(power_kw)::DECIMAL(11, 6) AS average_connector_power_kw,
                count(DISTINCT operator) AS unique_operators
            FROM {join_sql}""",
            "total_charging_stations",
        ),
    }


GOLD_COUNT_BY_STATE = _gold_view_queries("charger")["gold_count_by_state"][0]
GOLD_COUNT_BY_POWER_DETAILS = _gold_view_queries("charger")[
    "gold_count_by_power_details"
][0]
GOLD_COUNT_BY_POWER = _gold_view_queries("charger")["gold_count_by_power"][0]
GOLD_COMMISSIONED_OVER_TIME = _gold_view_queries("charger")[
    "gold_commissioned_over_time"
][0]
GOLD_KPIS = _gold_view_queries("charger")["gold_kpis"][0]

GOLD_COUNT_BY_STATE_THROUGH_EVSE = f"""
SELECT county, city, count(*) AS charger_count, {CHARGER_TYPE} AS charger_type
FROM charger_connector JOIN charger_evse USING (evse_id) JOIN charger_location USING (location_id)
WHERE country_code = 'US' GROUP BY ALL"""

GOLD_PUBLISH_VIEWS = f"WITH {NUMBERED}, {_LOCATIONS}, {_EVSES}, {_CONNECTORS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, '{stage}' AS stage, count(*) AS row_count,
        coalesce(sum({count_column}), 0)::BIGINT AS total FROM ({view_sql})"""
    for stage, prefix in (("before", "charger"), ("after", "merged"))
    for name, (view_sql, count_column) in _gold_view_queries(prefix).items()
)

_CANADIAN_VIEWS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS view_name, {count_column} AS total, * FROM ({view_sql})"
    for name, (view_sql, count_column) in _gold_view_queries("charger", "CA").items()
)

GOLD_REPORT = f"""
SELECT view_name, county, city, charger_type, power_category, operator, month, total, average_connector_power_kw,
    unique_operators
FROM ({_CANADIAN_VIEWS})"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH {NUMBERED}, {_CONNECTORS}
SELECT county, city, {CHARGER_TYPE} AS charger_type,
    count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after
FROM (SELECT *, false AS is_after FROM charger_connector UNION ALL SELECT *, true FROM merged_connector)
JOIN charger_location ON location_id = evse_id AND country_code = 'US' GROUP BY ALL"""

_SITE_COLUMNS = """
    fetched_at, received_at, id, uuid, numberofpoints, dateplanned, generalcomments,
    statustype.title AS statustype_title, operatorinfo.title AS operatorinfo_title, addressinfo.id AS addressinfo_id,
    addressinfo.addressline1 AS addressinfo_addressline1, addressinfo.addressline2 AS addressinfo_addressline2,
    addressinfo.town AS addressinfo_town, addressinfo.stateorprovince AS addressinfo_stateorprovince,
    addressinfo.postcode AS addressinfo_postcode, addressinfo.latitude AS addressinfo_latitude,
    addressinfo.longitude AS addressinfo_longitude, addressinfo.country.isocode AS addressinfo_country_isocode,
    plug.id AS connections_id, plug.voltage AS connections_voltage, plug.amps AS connections_amps,
    plug.powerkw AS connections_powerkw, plug.connectiontype.title AS connections_connectiontype_title,
    plug.currenttype.title AS connections_currenttype_title"""


def _array_positions_sql(array: str) -> str:
    return f"unnest(generate_series(1, greatest(len({array}), 1)))"


FLATTEN_DOCUMENTS = f"""
WITH plugs AS (SELECT *, connections[{_array_positions_sql("connections")}] AS plug FROM poi_feed),
notes AS (SELECT *, usercomments[{_array_positions_sql("usercomments")}] AS note FROM plugs)
SELECT delivery_id, {_SITE_COLUMNS}, note.id AS usercomments_id, note.rating AS usercomments_rating,
    note.datecreated AS usercomments_datecreated, note.tags[{_array_positions_sql("note.tags")}] AS usercomments_tags
FROM notes"""

FLATTEN_CHOSEN_ARRAYS = f"""
WITH places AS (SELECT *, {_array_positions_sql("connections")} AS place FROM poi_feed)
SELECT DISTINCT delivery_id, CASE WHEN len(connections) > 0 THEN place::INT END AS connections_pos, {_SITE_COLUMNS}
FROM (SELECT *, connections[place] AS plug FROM places)"""

FLATTEN_FANOUT = """
WITH sized AS (
    SELECT id, greatest(coalesce(numberofpoints, 1), 0) AS points, greatest(len(connections), 1)
        * greatest(list_sum(list_transform(usercomments, lambda note: greatest(len(note.tags), 1))), 1) AS size
    FROM poi_feed
)
SELECT id, count(*) AS documents, sum(size)::BIGINT AS flat_rows, max(size)::BIGINT AS largest_flat,
    sum(size * points)::BIGINT AS evse_rows, sum(size) / sum(sum(size)) OVER () AS flat_share
FROM sized GROUP BY id"""

RENEST_DOCUMENTS = """
WITH plugs AS (
    SELECT id, list(plug ORDER BY connections_id) AS connections FROM (
        SELECT id, connections_id, first(
            {id: connections_id, plug: connections_connectiontype_title, powerkw: connections_powerkw}
            ORDER BY connections_num_of_points) AS plug
        FROM bronze_poi WHERE connections_id IS NOT NULL GROUP BY ALL)
    GROUP BY id
),
notes AS (
    SELECT id, list({id: usercomments_id, rating: rating, tags: tags} ORDER BY usercomments_id) AS comments FROM (
        SELECT id, usercomments_id, first(usercomments_rating ORDER BY connections_num_of_points) AS rating,
            list_sort(list_distinct(list(usercomments_tags))) AS tags
        FROM bronze_poi WHERE usercomments_id IS NOT NULL GROUP BY ALL)
    GROUP BY id
)
SELECT id, uuid, operatorinfo_title AS operator, coalesce(connections, []) AS connections,
    coalesce(comments, []) AS comments
FROM (SELECT * FROM bronze_poi QUALIFY row_number() OVER (PARTITION BY id ORDER BY connections_num_of_points) = 1)
LEFT JOIN plugs USING (id) LEFT JOIN notes USING (id)"""

SQL_ID_FUNCTIONS = """
SELECT id, connections_num_of_points,
    list_transform(generate_series(1, coalesce(numberofpoints, 1)), lambda i: coalesce(uuid, 'None') || '-' || i)
        AS source_evse_ids,
    [coalesce(uuid, 'None') || '-' || connections_num_of_points] AS source_connector_ids
FROM bronze_poi"""

SITE_GRAIN_KEYS = """
WITH sites AS (
    SELECT *, row_number() OVER (ORDER BY addressinfo_id NULLS FIRST, id) AS location_id
    FROM (SELECT * FROM bronze_poi QUALIFY row_number() OVER (PARTITION BY id ORDER BY connections_num_of_points) = 1)
),
points AS (
    SELECT *, row_number() OVER (ORDER BY id, point_no) AS evse_id
    FROM (SELECT id, unnest(generate_series(1, coalesce(numberofpoints, 1))) AS point_no FROM sites)
)
SELECT id, point_no, location_id, evse_id, coalesce(uuid, 'None') || '-' || point_no AS source_evse_id
FROM sites LEFT JOIN points USING (id)"""

DISTINCT_LOCATION_ROWS = f"""
SELECT uuid AS source_location_id, addressinfo_addressline1 AS name, addressinfo_country_isocode AS country_code,
    addressinfo_town AS city, addressinfo_stateorprovince AS county, addressinfo_postcode AS postal_code,
    addressinfo_latitude AS latitude, addressinfo_longitude AS longitude, {location_status("statustype_title")} AS status,
    operatorinfo_title AS operator, count(*) AS copies
FROM bronze_poi GROUP BY ALL"""

LOCATION_UPSERT_BY_UUID = f"""
WITH stored AS (
    SELECT source_location_id, location_id, name, city, operator, status, created, modified
    FROM charger_location WHERE source_location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_location_id ORDER BY location_id) = 1
),
loaded AS (
    SELECT uuid AS source_location_id, addressinfo_addressline1 AS name, addressinfo_town AS city,
        operatorinfo_title AS operator, {location_status("statustype_title")} AS status, {RUN_TIME} AS modified
    FROM bronze_poi WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY id, connections_num_of_points) = 1
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN loaded USING (source_location_id)
UNION ALL BY NAME
SELECT loaded.*, location_id, created, 'updated' AS action FROM loaded JOIN stored USING (source_location_id)
UNION ALL BY NAME
SELECT *, {RUN_TIME} AS created, 'inserted' AS action,
    (SELECT coalesce(max(location_id), 0) FROM charger_location) + row_number() OVER (ORDER BY source_location_id)
        AS location_id
FROM loaded ANTI JOIN stored USING (source_location_id)"""

CONNECTOR_UPSERT_IDEMPOTENT = f"""
WITH {NUMBERED}, {_CONNECTORS},
stored AS (
    SELECT connector_id, struct_pack(connector_type, power_type, voltage, amperage, power_kw) AS ratings,
        created, modified
    FROM charger_connector QUALIFY row_number() OVER (PARTITION BY connector_id ORDER BY processed DESC) = 1
),
loaded AS (
    SELECT connector_id, struct_pack(connector_type, power_type, voltage, amperage, power_kw) AS ratings
    FROM loaded_connector
),
judged AS (
    SELECT coalesce(s.connector_id, l.connector_id) AS connector_id, coalesce(l.ratings, s.ratings) AS ratings,
        created, modified, CASE WHEN s.ratings IS NULL THEN 'inserted' WHEN l.ratings IS NULL THEN 'kept'
            WHEN s.ratings IS NOT DISTINCT FROM l.ratings THEN 'unchanged' ELSE 'updated' END AS action
    FROM stored s FULL JOIN loaded l ON s.connector_id IS NOT DISTINCT FROM l.connector_id
)
SELECT connector_id, unnest(ratings), coalesce(created, {RUN_TIME}) AS created,
    CASE WHEN action IN ('inserted', 'updated') THEN {RUN_TIME} ELSE modified END AS modified, action
FROM judged"""

DECOMMISSION_MISSING_SITES = f"""
WITH missing AS (
    SELECT location_id FROM charger_location ANTI JOIN bronze_poi ON uuid = source_location_id
    WHERE source_location_id IS NOT NULL
),
everything AS (
    SELECT 'location' AS entity, location_id AS entity_id, location_id, decommissioned, modified FROM charger_location
    UNION ALL SELECT 'evse', evse_id, location_id, decommissioned, modified FROM charger_evse
)
SELECT entity, entity_id, CASE WHEN changed THEN DATE '2025-07-01' ELSE decommissioned END AS decommissioned,
    CASE WHEN changed THEN {RUN_TIME} ELSE modified END AS modified, changed
FROM (SELECT *, decommissioned IS NULL AND location_id IN (FROM missing) AS changed FROM everything)"""

SILVER_COMPACTION = """
WITH locations AS (
    SELECT location_id, min(location_id) OVER (PARTITION BY source_location_id) AS survivor
    FROM charger_location WHERE source_location_id IS NOT NULL
),
moved AS (
    SELECT evse_id, coalesce(survivor, location_id) AS location_id, source_evse_id,
        (SELECT count(*) FROM charger_connector c WHERE c.evse_id = e.evse_id) AS connectors
    FROM charger_evse e LEFT JOIN locations USING (location_id)
)
SELECT min(evse_id) AS evse_id, location_id, source_evse_id, count(*) AS merged_rows,
    sum(connectors)::BIGINT AS connector_count
FROM moved GROUP BY location_id, source_evse_id"""

SILVER_HIERARCHY_SYNC = f"""
WITH locations AS (
    SELECT location_id, min(location_id) OVER (PARTITION BY source_location_id) AS survivor
    FROM charger_location WHERE source_location_id IS NOT NULL
),
moved AS (
    SELECT evse_id, coalesce(survivor, location_id) AS location_id, source_evse_id, created
    FROM charger_evse LEFT JOIN locations USING (location_id)
),
evses AS (SELECT *, min(evse_id) OVER (PARTITION BY location_id, source_evse_id) AS survivor FROM moved),
sites AS (
    SELECT uuid, location_id, numberofpoints
    FROM bronze_poi JOIN ({LOCATION_UPSERT_BY_UUID}) ON uuid = source_location_id
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY id, connections_num_of_points) = 1
),
points AS (
    SELECT *, uuid || '-' || point_no AS source_evse_id
    FROM (SELECT uuid, location_id, unnest(generate_series(1, coalesce(numberofpoints, 1))) AS point_no FROM sites)
),
taken AS (SELECT evse_id FROM charger_evse UNION ALL SELECT evse_id FROM charger_connector),
merged AS (
    SELECT evse_id, location_id, source_evse_id, created, uuid, point_no,
        CASE WHEN point_no IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM evses LEFT JOIN points USING (location_id, source_evse_id) WHERE evse_id = survivor
    UNION ALL
    SELECT (SELECT coalesce(max(evse_id), 0) FROM taken) + row_number() OVER (ORDER BY location_id, point_no),
        location_id, source_evse_id, {RUN_TIME}, uuid, point_no, 'inserted'
    FROM points ANTI JOIN evses USING (location_id, source_evse_id)
),
listed AS (
    SELECT connections_id AS connector_id, evse_id FROM bronze_poi JOIN merged USING (uuid)
    WHERE point_no = 1 AND connections_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY connections_id ORDER BY id, connections_num_of_points) = 1
),
connectors AS (
    SELECT evse_id FROM listed
    UNION ALL
    SELECT coalesce(survivor, evse_id)
    FROM (FROM charger_connector ANTI JOIN listed USING (connector_id)) LEFT JOIN evses USING (evse_id)
)
SELECT evse_id, location_id, source_evse_id, created, action,
    (SELECT count(*) FROM connectors c WHERE c.evse_id = merged.evse_id) AS connector_count
FROM merged"""
