"""DuckDB SQL reference implementations of the geospatial queries, used by the tests."""

from chargelake.duckdb_sql import CONNECTOR_LOCATIONS_CTE, SITES_CTE, haversine_km


def _within_distance_sql(radius_km: float) -> str:
    """Build the join condition for distinct sites `a` and `b` within the radius. A degree of latitude is over 100 km."""
    latitude_filter = f"b.latitude BETWEEN a.latitude - {radius_km / 100} AND a.latitude + {radius_km / 100}"
    return f"{latitude_filter} AND a.site_id != b.site_id AND {haversine_km('a', 'b')} <= {radius_km}"


DUPLICATE_SITE_PAIRS = f"""
WITH {SITES_CTE},
pairs AS (
    SELECT a.site_id AS site_a, b.site_id AS site_b, 1000 * {haversine_km("a", "b")} AS distance_m,
        regexp_extract_all(lower(trim(a.name, ' ')), '(?s).') AS one,
        regexp_extract_all(lower(trim(b.name, ' ')), '(?s).') AS other,
        list_distinct(list_concat(one, other)) AS alphabet, coalesce(a.operator = b.operator, false) AS same_operator
    FROM located a JOIN located b ON {_within_distance_sql(0.05)} WHERE a.site_id < b.site_id
)
-- DuckDB counts edits in bytes, so each code point is first replaced by a one-byte character.
SELECT site_a, site_b, distance_m, levenshtein(
    array_to_string(list_transform(one, lambda c: chr(list_position(alphabet, c))), ''),
    array_to_string(list_transform(other, lambda c: chr(list_position(alphabet, c))), ''))::INT AS name_edits,
    same_operator
FROM pairs"""

COMPETITORS_NEARBY = f"""
WITH {SITES_CTE},
pairs AS (
    SELECT a.site_id, b.site_id AS other, CASE WHEN b.operator IS DISTINCT FROM a.operator THEN b.operator END AS rival
    FROM located a JOIN located b ON {_within_distance_sql(1)}
)
SELECT site_id, count(other) AS neighbours, count(rival) AS rival_sites, count(DISTINCT rival) AS rival_operators
FROM located LEFT JOIN pairs USING (site_id) GROUP BY site_id"""

NEAREST_DC_SITES = f"""
WITH {SITES_CTE}, {CONNECTOR_LOCATIONS_CTE},
dc AS (SELECT * FROM located SEMI JOIN (FROM placed WHERE power_type = 'DC') USING (source_location_id)),
closest AS (
    SELECT a.site_id, min({{km: round({haversine_km("a", "b")}, 9), id: b.site_id}}, 3) AS found
    FROM located a JOIN dc b ON a.site_id != b.site_id GROUP BY a.site_id
)
SELECT site_id, generate_subscripts(found, 1)::INT AS place,
    unnest(found).id AS dc_site_id, unnest(found).km AS distance_km
FROM closest"""

DENSITY_GRID = f"""
WITH {SITES_CTE}, {CONNECTOR_LOCATIONS_CTE}
SELECT zoom, floor(latitude / size)::INT AS cell_y, floor(longitude / size)::INT AS cell_x,
    count(DISTINCT site_id) AS sites, count(evse_id) AS connectors,
    coalesce(sum(power_kw), 0)::DECIMAL(17, 2) AS total_kw
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([4, 1, 0.25]) AS size FROM located)
LEFT JOIN placed USING (source_location_id) GROUP BY ALL"""

DUPLICATE_SITE_CLUSTERS = f"""
WITH RECURSIVE {SITES_CTE},
links AS (
    SELECT a.site_id AS one, b.site_id AS other FROM located a JOIN located b ON {_within_distance_sql(0.05)}
    WHERE coalesce(lower(trim(a.operator, ' ')) = lower(trim(b.operator, ' ')), true)
),
reached AS (
    SELECT site_id, site_id AS member FROM sites
    UNION SELECT site_id, other FROM reached JOIN links ON member = one
)
SELECT site_id, min(member) AS survivor_id, count(*) AS cluster_size FROM reached GROUP BY site_id"""

CHARGING_HUBS = f"""
WITH RECURSIVE {SITES_CTE},
links AS (SELECT a.site_id AS one, b.site_id AS other FROM located a JOIN located b ON {_within_distance_sql(0.5)}),
cores AS (SELECT one AS site_id FROM links GROUP BY one HAVING count(*) >= 3),
reached AS (
    SELECT site_id, site_id AS member FROM cores
    UNION SELECT site_id, other FROM reached JOIN links ON member = one WHERE other IN (FROM cores)
),
hubs AS (SELECT site_id, min(member) AS own FROM reached GROUP BY site_id),
beside AS (SELECT one AS site_id, min(own) AS lowest FROM links JOIN hubs ON other = hubs.site_id GROUP BY one)
SELECT site_id, CASE WHEN own IS NOT NULL THEN 'core' WHEN lowest IS NOT NULL THEN 'border' ELSE 'isolated' END AS role,
    coalesce(own, lowest) AS hub_id
FROM located LEFT JOIN hubs USING (site_id) LEFT JOIN beside USING (site_id)"""
