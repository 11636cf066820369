"""DuckDB reference queries that give the tests each report's expected output."""

from chargelake.duckdb_sql import (
    CONNECTOR_LOCATIONS_CTE,
    SITES_CTE,
    VERSIONS_CTE,
    parse_date,
    zone_lookup_cte,
)

SITE_SUMMARY = f"""
WITH {SITES_CTE}, {CONNECTOR_LOCATIONS_CTE},
points AS (
    SELECT source_location_id, count(DISTINCT source_evse_id) AS evses
    FROM charger_evse JOIN charger_location USING (location_id) GROUP BY 1
)
SELECT site_id, source_location_id, s.country_code, operator, coalesce(evses, 0) AS evse_count,
    count(evse_id) AS connector_count, count(*) FILTER (power_type = 'DC') AS dc_count,
    sum(power_kw)::DECIMAL(17, 2) AS total_kw, max(power_kw) AS max_kw
FROM sites s LEFT JOIN points USING (source_location_id) LEFT JOIN placed USING (source_location_id) GROUP BY ALL"""

NETWORK_ROLLUP = f"""
WITH {CONNECTOR_LOCATIONS_CTE}
SELECT CASE grouping(country_code, county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'country'
        ELSE 'all' END AS level,
    country_code, county, city, count(*) AS connectors, count(DISTINCT source_location_id) AS sites,
    sum(power_kw)::DECIMAL(17, 2) AS total_kw
FROM placed GROUP BY ROLLUP (country_code, county, city)"""

OPERATOR_MARKET_SHARE = f"""
WITH {SITES_CTE},
shares AS (
    SELECT country_code, county, operator, count(*) AS sites,
        count(*) / sum(count(*)) OVER (PARTITION BY country_code, county) AS share
    FROM sites WHERE operator != '' GROUP BY country_code, county, operator
)
SELECT country_code, county,
    (row_number() OVER (PARTITION BY country_code, county ORDER BY sites DESC, operator))::INT AS place,
    operator, sites, share, sum(share * share) OVER (PARTITION BY country_code, county) AS concentration
FROM shares QUALIFY place <= 5"""

CUMULATIVE_GROWTH = f"""
WITH {SITES_CTE},
opened AS (
    SELECT country_code, date_trunc('month', commissioned)::DATE AS since FROM sites WHERE commissioned IS NOT NULL
),
months AS (
    SELECT country_code, unnest(generate_series(min(since), max(since), INTERVAL 1 MONTH))::DATE AS month
    FROM opened GROUP BY country_code
)
SELECT m.country_code, month, count(*) FILTER (since = month) AS new_sites, count(*) AS total_sites,
    count(*) FILTER (since > month - INTERVAL 12 MONTH) AS last_12_months,
    last_12_months / nullif(total_sites - last_12_months, 0) AS yearly_growth
FROM months m JOIN opened o ON m.country_code IS NOT DISTINCT FROM o.country_code AND since <= month
GROUP BY m.country_code, month"""

PLUG_SHARE_BY_YEAR = f"""
WITH {CONNECTOR_LOCATIONS_CTE}
SELECT commissioned_year, connector_type, count(*) AS connectors,
    count(*) / sum(count(*)) OVER (PARTITION BY commissioned_year) AS share, median(power_kw::DOUBLE) AS median_kw
FROM (SELECT *, year(commissioned)::INT AS commissioned_year FROM placed WHERE commissioned IS NOT NULL)
GROUP BY commissioned_year, connector_type"""

PLUG_COMBINATIONS = f"""
WITH RECURSIVE {CONNECTOR_LOCATIONS_CTE},
offers AS (
    SELECT DISTINCT source_location_id AS site, connector_type AS plug FROM placed
    WHERE source_location_id IS NOT NULL AND connector_type IS NOT NULL
),
weighed AS (
    SELECT *, count(DISTINCT site) OVER () AS everyone, count(*) OVER (PARTITION BY plug) / everyone AS single
    FROM offers
),
subsets AS (
    SELECT site, everyone, [plug] AS plugs, single AS by_chance FROM weighed
    UNION ALL
    SELECT s.site, s.everyone, list_append(plugs, plug), by_chance * single
    FROM subsets s JOIN weighed w ON s.site = w.site AND plug > plugs[-1]
)
SELECT plugs, count(*) AS sites, count(*) / everyone AS support, support / min(by_chance) AS lift
FROM subsets GROUP BY plugs, everyone HAVING count(*) * 100 >= everyone"""

COMMENTS_BY_LOCAL_HOUR = rf"""
WITH notes AS (
    SELECT * FROM bronze_poi WHERE usercomments_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, usercomments_id ORDER BY connections_num_of_points) = 1
),
{zone_lookup_cte("notes", "addressinfo_latitude", "addressinfo_longitude")}
SELECT zone_name AS timezone,
    hour(try_strptime(usercomments_datecreated, '%Y-%m-%dT%H:%M:%SZ') + to_minutes(utc_offset_minutes))::INT
        AS local_hour,
    count(*) AS comments, avg(usercomments_rating) AS average_rating
FROM notes JOIN zones ON north = addressinfo_latitude AND east = addressinfo_longitude
WHERE regexp_full_match(usercomments_datecreated, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND local_hour IS NOT NULL
GROUP BY 1, 2"""

_DIFFERING = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in (
        "addressinfo",
        "connections",
        "dateplanned",
        "numberofpoints",
        "operatorinfo",
        "statustype",
    )
)

SITE_SNAPSHOT_DIFF = f"""
WITH latest AS (
    SELECT *, fetched_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' AS is_old FROM poi_feed
    QUALIFY row_number() OVER (PARTITION BY id, is_old ORDER BY fetched_at DESC, delivery_id DESC) = 1
),
compared AS (
    SELECT id, o.delivery_id AS old_delivery_id, n.delivery_id AS new_delivery_id,
        CASE WHEN o.id = n.id THEN concat_ws(',', {_DIFFERING}) ELSE '' END AS changed_fields
    FROM (FROM latest WHERE is_old) o FULL JOIN (FROM latest WHERE NOT is_old) n USING (id)
)
SELECT id, old_delivery_id, new_delivery_id,
    CASE WHEN old_delivery_id IS NULL THEN 'new' WHEN new_delivery_id IS NULL THEN 'not_seen'
        WHEN changed_fields = '' THEN 'unchanged' ELSE 'changed' END AS change,
    changed_fields
FROM compared"""

CONNECTION_CHANGE_LOG = f"""
WITH {VERSIONS_CTE},
paired AS (
    SELECT *, lag(connections) OVER (PARTITION BY id ORDER BY fetched_at, delivery_id) AS earlier FROM versions
),
listed AS (
    SELECT *, unnest(list_distinct(list_transform(list_concat(connections, earlier), lambda c: c.id))) AS connection_id
    FROM paired
),
sides AS (
    SELECT *, list_filter(earlier, lambda c: c.id = connection_id)[1] AS o,
        list_filter(connections, lambda c: c.id = connection_id)[1] AS n
    FROM listed
)
SELECT delivery_id, connection_id, id, fetched_at,
    CASE WHEN o IS NULL THEN 'added' WHEN n IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.powerkw AS old_powerkw, n.powerkw AS new_powerkw
FROM sides
WHERE (o.id, o.voltage, o.amps, o.powerkw, o.connectiontype.title, o.currenttype.title)
    IS DISTINCT FROM (n.id, n.voltage, n.amps, n.powerkw, n.connectiontype.title, n.currenttype.title)"""

_MONTHS = """
months AS (
    SELECT first_day::DATE AS month, timezone('UTC', first_day) AS begins,
        timezone('UTC', first_day + INTERVAL 1 MONTH) AS ends
    FROM (
        SELECT unnest(generate_series(
            date_trunc('month', timezone('UTC', min(fetched_at))), timezone('UTC', max(fetched_at)), INTERVAL 1 MONTH
        )) AS first_day FROM poi_feed)
)"""

MONTH_END_NETWORK = f"""
WITH {VERSIONS_CTE}, {_MONTHS},
states AS (
    SELECT month, addressinfo.country.isocode AS country_code, status, numberofpoints
    FROM months JOIN versions ON fetched_at < ends
    QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT month, country_code, status, count(*) AS sites, sum(greatest(coalesce(numberofpoints, 1), 0))::BIGINT AS points
FROM states GROUP BY ALL"""

OPERATOR_AVAILABILITY = f"""
WITH {VERSIONS_CTE}, {_MONTHS},
spans AS (
    SELECT id, operator, status, fetched_at, coalesce(
        lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, delivery_id), max(fetched_at) OVER ()) AS until
    FROM versions
),
pieces AS (
    SELECT *, (epoch_us(least(until, ends)) - epoch_us(greatest(fetched_at, begins))) / 3.6e9 AS hours
    FROM spans JOIN months ON fetched_at < ends AND until > begins
    WHERE status IS DISTINCT FROM 'Planned For Future Date'
)
SELECT operator, month, count(DISTINCT id) AS sites, sum(hours) AS observed_hours,
    sum(if(status = 'Operational', hours, 0)) AS operational_hours, operational_hours / observed_hours AS availability
FROM pieces WHERE hours > 0 GROUP BY operator, month"""

PLANNED_SITE_OPENINGS = f"""
WITH {VERSIONS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, delivery_id) AS place FROM versions),
planned AS (
    SELECT id, place, fetched_at AS first_planned_at, {parse_date("dateplanned")} AS planned_date
    FROM ranked WHERE status = 'Planned For Future Date' QUALIFY place = min(place) OVER (PARTITION BY id)
)
SELECT p.id, first_planned_at, planned_date, min(fetched_at) AS opened_at,
    (timezone('UTC', opened_at)::DATE - planned_date)::INT AS days_late
FROM planned p LEFT JOIN ranked r ON r.id = p.id AND r.place > p.place AND status = 'Operational'
GROUP BY p.id, first_planned_at, planned_date"""
