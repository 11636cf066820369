"""Result checks for the named queries without SQL. Each is named after its query and takes a folder of input tables.

Exact results are compared with a brute-force reference. Estimates and models are checked against their error bounds.
"""

import math
import statistics
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from chargelake.duckdb_sql import CONNECTOR_LOCATIONS_CTE, SITES_CTE
from chargelake.plans import duckdb_sql as layers
from chargelake.plans.bronze import DECLARED_COLUMNS, POSITION_COLUMN
from chargelake.schemas import SITE_DOCUMENT_SCHEMA
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    connect_duckdb,
    collect_records,
    fetch_sql_rows,
    read_table_rows,
)
from tests.support.rows import BRONZE_SCHEMA, make_arrow_table

_CURRENT_TYPES = ("AC (Single-Phase)", "AC (Three-Phase)", "DC")


def _group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def _read_json_lines(data_dir: str) -> list[dict]:
    lines = [
        line
        for line in read_table_rows(data_dir, "landed_lines")
        if line["file_path"].endswith(".json")
    ]
    return [
        line | {"value": brute_force.parse_strict_json(line["line_text"])}
        for line in lines
        if line["line_text"].strip()
    ]


def _read_json_object_lines(data_dir: str) -> list[dict]:
    return [
        line for line in _read_json_lines(data_dir) if isinstance(line["value"], dict)
    ]


def _cast_valid_sites(values) -> list[dict]:
    return [
        brute_force.cast_json_value(value, SITE_DOCUMENT_SCHEMA)
        for value in values
        if brute_force.is_site(value)
    ]


def _read_fetched_documents(
    data_dir: str, float_type: type = float
) -> list[tuple[str, dict]]:
    documents = []
    for response in read_table_rows(data_dir, "api_responses"):
        body = brute_force.parse_strict_json(response["body"], float_type)
        if (
            response["status_code"] == 200
            and isinstance(body, list)
            and all(isinstance(item, dict) for item in body)
        ):
            documents += [
                (f"data_{response['run_at'].astimezone(UTC):%Y-%m-%dT%H_%M_%SZ}", item)
                for item in body
            ]
    return documents


def _build_expected_silver(data_dir: str, documents: list[dict], stored: str):
    """Merge the documents into the existing silver rows matching the `stored` predicate and return the DuckDB connection."""
    conn = connect_duckdb(data_dir)
    conn.register(
        "loaded", make_arrow_table(BRONZE_SCHEMA, brute_force.bronze_rows(documents))
    )
    conn.execute("CREATE OR REPLACE VIEW bronze_poi AS FROM loaded")
    for entity in ("location", "evse", "connector"):
        conn.execute(
            f"CREATE TABLE old_{entity} AS FROM charger_{entity} WHERE {stored}"
        )
        conn.execute(f"CREATE OR REPLACE VIEW charger_{entity} AS FROM old_{entity}")
        conn.execute(
            f"CREATE TABLE new_{entity} AS {getattr(layers, f'SILVER_{entity.upper()}_LOAD')}"
        )
        conn.execute(f"CREATE OR REPLACE VIEW charger_{entity} AS FROM new_{entity}")
    return conn


def land_api_responses(result: DataFrame, data_dir: str) -> None:
    def summarize_document(document: dict) -> tuple:
        uuid = brute_force.cast_json_value(
            document.get("UUID"), SITE_DOCUMENT_SCHEMA["UUID"].dataType
        )
        connections = document.get("Connections")
        return (
            brute_force.as_bigint(document.get("ID")),
            uuid,
            len(connections) if type(connections) is list else 0,
        )

    fetched = zip(
        _read_fetched_documents(data_dir), _read_fetched_documents(data_dir, Fraction)
    )
    assert_rows_equal(
        [
            row
            | {
                "document": repr(
                    brute_force.parse_strict_json(row["document"], Fraction)
                )
            }
            for row in collect_records(result)
        ],
        [
            (batch, *summarize_document(document), repr(exact_document))
            for (batch, document), (_, exact_document) in fetched
        ],
    )


def bronze_load(result: DataFrame, data_dir: str) -> None:
    rows = collect_records(result)
    documents = _cast_valid_sites(line["value"] for line in _read_json_lines(data_dir))
    assert result.schema.simpleString() == BRONZE_SCHEMA.simpleString()
    assert_rows_equal(
        rows, brute_force.bronze_rows(documents, rows and rows[0]["storage_path"])
    )


def bronze_load_open_schema(result: DataFrame, data_dir: str) -> None:
    rows = brute_force.get_non_null_columns(
        list(
            filter(
                brute_force.is_site,
                (line["value"] for line in _read_json_object_lines(data_dir)),
            )
        )
    )
    non_null_counts = Counter(name for row in rows for name in row)
    column_names = {*DECLARED_COLUMNS.names, *non_null_counts}
    expected = [
        (name, name in DECLARED_COLUMNS.names, non_null_counts[name], len(rows))
        for name in column_names
    ]
    assert_rows_equal(result.drop("data_type"), expected)


def bronze_quarantine(result: DataFrame, data_dir: str) -> None:
    def get_quarantine_reason(value) -> str:
        if not isinstance(value, dict):
            return "not_an_object"
        return (
            "no_id"
            if value.get("ID") is None and brute_force.is_site(value | {"ID": 1})
            else "wrong_type"
        )

    invalid_lines = [
        line
        for line in _read_json_lines(data_dir)
        if not brute_force.is_site(line["value"])
    ]
    counts = Counter(
        (line["file_path"], get_quarantine_reason(line["value"]))
        for line in invalid_lines
    )
    assert_rows_equal(result, [(*key, count) for key, count in counts.items()])


def quarantine_replay(result: DataFrame, data_dir: str) -> None:
    values = [line["value"] for line in _read_json_object_lines(data_dir)]
    existing_counts = Counter(
        row["id"]
        for site in _cast_valid_sites(values)
        for row in brute_force.flat_rows(site)
    )
    recovered_sites = (
        brute_force.fitting_parts(value)
        for value in values
        if not brute_force.is_site(value)
    )
    rows = brute_force.bronze_rows(
        site for site in recovered_sites if site["id"] is not None
    )
    assert_rows_equal(
        result,
        [
            (
                *map(row.get, DECLARED_COLUMNS.names),
                existing_counts[row["id"]] + row[POSITION_COLUMN],
            )
            for row in rows
        ],
    )


def stream_bronze_ingest(result: DataFrame, data_dir: str) -> None:
    sites = [
        (line["file_path"], site)
        for line in _read_json_lines(data_dir)
        for site in _cast_valid_sites([line["value"]])
    ]
    assert_rows_equal(
        result,
        [
            (path, *row.values())
            for path, site in sites
            for row in brute_force.flat_rows(site)
        ],
    )


def end_to_end_run(result: DataFrame, data_dir: str) -> None:
    documents = _cast_valid_sites(
        document for _, document in _read_fetched_documents(data_dir)
    )
    conn = _build_expected_silver(data_dir, documents, stored="false")
    assert_rows_equal(result, conn.sql(layers.GOLD_COUNT_BY_STATE).fetchall())


def end_to_end_refresh(result: DataFrame, data_dir: str) -> None:
    conn = _build_expected_silver(
        data_dir,
        _cast_valid_sites(line["value"] for line in _read_json_lines(data_dir)),
        stored="true",
    )
    tables = ("location", "evse", "connector", "connector WHERE connector_id IS NULL")
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM charger_{table})" for table in tables
    )
    assert_rows_equal(
        result,
        conn.sql(f"SELECT {count_subqueries}, * FROM ({layers.GOLD_KPIS})").fetchall(),
    )


def json_tree_scan(result: DataFrame, data_dir: str) -> None:
    expected = []
    for (path,), lines in _group_rows(_read_json_lines(data_dir), "file_path").items():
        objects = [line["value"] for line in lines if isinstance(line["value"], dict)]
        site_ids = {brute_force.as_bigint(value.get("ID")) for value in objects} - {
            None
        }
        expected.append(
            (
                path,
                path.count("/"),
                len(objects),
                len(lines) - len(objects),
                len(site_ids),
            )
        )
    assert_rows_equal(result, expected)


def _get_json_type(value) -> str:
    return {bool: "boolean", str: "string"}.get(type(value), "number")


def json_schema_inference(result: DataFrame, data_dir: str) -> None:
    values_by_path = defaultdict(list)
    doc_ids_by_path = defaultdict(set)
    for doc_id, line in enumerate(_read_json_object_lines(data_dir)):
        for path, value in brute_force.iter_scalar_values(line["value"]):
            values_by_path[path].append(value)
            doc_ids_by_path[path].add(doc_id)

    def infer_type(values: list) -> str:
        if all(brute_force.as_bigint(value) is not None for value in values):
            return "bigint"
        json_types = set(map(_get_json_type, values))
        return (
            "double"
            if json_types == {"number"}
            else "boolean" if json_types == {"boolean"} else "string"
        )

    assert_rows_equal(
        result,
        [
            (path, infer_type(values), len(values), len(doc_ids_by_path[path]))
            for path, values in values_by_path.items()
        ],
    )


def json_schema_drift(result: DataFrame, data_dir: str) -> None:
    monthly_schemas = defaultdict(lambda: defaultdict(set))
    for line in _read_json_object_lines(data_dir):
        types_by_path = monthly_schemas[
            line["landed_at"].astimezone(UTC).date().replace(day=1)
        ]
        for path, value in brute_force.iter_scalar_values(line["value"]):
            types_by_path[path].add(_get_json_type(value))
    expected = []
    for prev_month, month in pairwise(sorted(monthly_schemas)):
        for path in {*monthly_schemas[prev_month], *monthly_schemas[month]}:
            old, new = (
                ",".join(sorted(monthly_schemas[period][path])) or None
                for period in (prev_month, month)
            )
            if old != new:
                expected.append(
                    (
                        month,
                        path,
                        "added" if not old else "removed" if not new else "retyped",
                        old,
                        new,
                    )
                )
    assert_rows_equal(result, expected)


def address_standardisation(result: DataFrame, data_dir: str) -> None:
    """Check that all rows are preserved and city names differing only in case or whitespace normalize to one value."""
    normalized_by_id = {row["location_id"]: row for row in collect_records(result)}
    source_rows = read_table_rows(data_dir, "charger_location")
    assert result.count() == len(normalized_by_id) == len(source_rows)
    spellings = defaultdict(set)
    for row in source_rows:
        normalized = normalized_by_id[row["location_id"]]
        spellings[normalized["country_code"], *(row["city"] or "").lower().split()].add(
            normalized["city"]
        )
    assert all(len(variants) == 1 for variants in spellings.values())


def _read_located_points(data_dir: str, dc_only: bool = False) -> list[tuple]:
    dc_join = (
        "SEMI JOIN (FROM placed WHERE power_type = 'DC') USING (source_location_id)"
        if dc_only
        else ""
    )
    return fetch_sql_rows(
        data_dir,
        f"WITH {SITES_CTE}, {CONNECTOR_LOCATIONS_CTE} SELECT latitude, longitude FROM located {dc_join}",
    )


def dc_corridor_routes(result: DataFrame, data_dir: str) -> None:
    assert_rows_equal(
        result, brute_force.compute_routes(_read_located_points(data_dir, dc_only=True))
    )


def new_site_placement(result: DataFrame, data_dir: str) -> None:
    assert_rows_equal(
        result,
        brute_force.select_placements(
            _read_located_points(data_dir), _read_located_points(data_dir, dc_only=True)
        ),
    )


def _sum_squared_deviations(points: np.ndarray) -> float:
    return float(((points - points.mean(axis=0)) ** 2).sum())


def service_regions(result: DataFrame, data_dir: str) -> None:
    sites = fetch_sql_rows(
        data_dir,
        f"WITH {SITES_CTE} SELECT site_id, latitude, longitude FROM located ORDER BY 1",
    )
    rows = sorted(tuple(row.values()) for row in collect_records(result))
    assert [row[0] for row in rows] == [site[0] for site in sites]
    if not rows:
        return
    points = np.array([site[1:] for site in sites])
    regions = np.array([row[1] for row in rows])
    centroids = np.array(sorted({row[1:] for row in rows}))
    assert centroids[:, 0].tolist() == list(
        range(min(16, len({site[1:] for site in sites})))
    )
    sq_distances = ((points[:, None] - centroids[:, 1:]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), regions]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).all()
    assert all(
        math.dist(points[regions == region_id].mean(axis=0), centroid) <= 0.1
        for region_id, *centroid in centroids
    )
    assert len(
        points
    ) < 500 or assigned_sq_distances.sum() <= 0.1 * _sum_squared_deviations(points)


def site_segments(result: DataFrame, data_dir: str) -> None:
    features_sql = f"""WITH {SITES_CTE}, {CONNECTOR_LOCATIONS_CTE}
        SELECT site_id, ln(count(*)), ln(max(power_kw)), count(*) FILTER (power_type = 'DC') / count(*)
        FROM sites JOIN placed USING (source_location_id) WHERE power_kw > 0 GROUP BY 1"""
    rows = [tuple(row.values()) for row in collect_records(result)]
    assert_rows_equal([row[:4] for row in rows], fetch_sql_rows(data_dir, features_sql))
    distinct_vectors = {row[1:4] for row in rows}
    assert len({row[1:] for row in rows}) == len(distinct_vectors)
    assert {row[4] for row in rows} == set(range(min(6, len(distinct_vectors))))
    if len(rows) >= 500:
        points = np.array([row[1:4] for row in rows])
        segments = np.array([row[4] for row in rows])
        scaled = points / points.std(axis=0)
        assert sum(
            _sum_squared_deviations(scaled[segments == segment_id])
            for segment_id in range(6)
        ) <= 0.25 * _sum_squared_deviations(scaled)


def _assert_estimate(estimate: int, values: set) -> None:
    exact_count = len(values - {None})
    assert abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 2) if exact_count else 0
    )


def approx_state_kpis(result: DataFrame, data_dir: str) -> None:
    rows_by_state = _group_rows(
        read_table_rows(data_dir, "bronze_poi"),
        "addressinfo_country_isocode",
        "addressinfo_stateorprovince",
    )
    for row in collect_records(result):
        state_rows = rows_by_state.pop((row["country_code"], row["county"]))
        assert row["flat_rows"] == len(state_rows)
        for metric, column in {
            "sites": "id",
            "connectors": "connections_id",
            "operators": "operatorinfo_title",
        }.items():
            _assert_estimate(
                row[metric], {state_row[column] for state_row in state_rows}
            )
    assert not rows_by_state


def approx_power_quantiles(result: DataFrame, data_dir: str) -> None:
    rated_connectors = [
        row
        for row in read_table_rows(data_dir, "charger_connector")
        if row["power_kw"] is not None
    ]
    groups = _group_rows(rated_connectors, "connector_type", "power_type")
    for row in collect_records(result):
        powers = sorted(
            connector["power_kw"]
            for connector in groups.pop((row["connector_type"], row["power_type"]))
        )
        assert row["connectors"] == len(powers)
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, power in enumerate(powers, 1)
                if power == row[f"p{percentile}_kw"]
            ]
            assert any(
                abs(rank - percentile / 100 * len(powers)) <= 0.005 * len(powers) + 1
                for rank in ranks
            )
    assert not groups


def approx_rolling_sites(result: DataFrame, data_dir: str) -> None:
    ids_by_day = defaultdict(set)
    for row in read_table_rows(data_dir, "poi_feed"):
        ids_by_day[row["fetched_at"].astimezone(UTC).date()].add(row["id"])
    date_range = (
        [
            min(ids_by_day) + timedelta(days)
            for days in range((max(ids_by_day) - min(ids_by_day)).days + 1)
        ]
        if ids_by_day
        else []
    )
    rows = collect_records(result)
    assert sorted(row["day"] for row in rows) == date_range
    for row in rows:
        for days in (1, 7, 30):
            window = (
                ids_by_day.get(row["day"] - timedelta(lag), ()) for lag in range(days)
            )
            _assert_estimate(row[f"sites_{days}d"], set().union(*window))


def approx_heavy_keys(result: DataFrame, data_dir: str) -> None:
    rows = read_table_rows(data_dir, "bronze_poi")
    columns = ("id", "connections_id", "operatorinfo_title", "addressinfo_town")
    counts = Counter(
        (name, str(row[name]))
        for row in rows
        for name in columns
        if row[name] is not None
    )
    assert_rows_equal(
        result,
        [(*key, count) for key, count in counts.items() if count * 200 >= len(rows)],
    )


def _collect_scored_connectors(result: DataFrame, data_dir: str) -> list[dict]:
    """Join each connector to its result row, asserting that there is exactly one per connector."""
    scores = {
        (row["connector_id"], row["processed"].timestamp()): row
        for row in collect_records(result)
    }
    connectors = read_table_rows(data_dir, "charger_connector")
    assert result.count() == len(connectors)
    return [
        row | scores[row["connector_id"], row["processed"].timestamp()]
        for row in connectors
    ]


def _split_train_holdout(
    rows: list[dict], label_col: str, prediction_col: str, *feature_cols: str
) -> tuple[list, list[dict]]:
    assert all(
        row["held_out"]
        == (row["connector_id"] is not None and row["connector_id"] % 5 == 0)
        for row in rows
    )
    assert len(_group_rows(rows, *feature_cols)) == len(
        _group_rows(rows, *feature_cols, prediction_col)
    )
    labelled = [row for row in rows if row[label_col] is not None]
    return [row[label_col] for row in labelled if not row["held_out"]], [
        row for row in labelled if row["held_out"]
    ]


def predict_power_type(result: DataFrame, data_dir: str) -> None:
    rows = _collect_scored_connectors(result, data_dir)
    feature_cols = ("connector_type", "voltage", "amperage", "power_kw")
    assert all(
        row["label"]
        == (row["power_type"] if row["power_type"] in _CURRENT_TYPES else None)
        for row in rows
    )
    assert all(row["predicted"] in _CURRENT_TYPES for row in rows)
    train_labels, holdout_rows = _split_train_holdout(
        rows, "label", "predicted", *feature_cols
    )
    if len(holdout_rows) >= 100:
        majority_class = statistics.mode(train_labels)
        error_count = sum(row["predicted"] != row["label"] for row in holdout_rows)
        assert (
            error_count
            <= sum(row["label"] != majority_class for row in holdout_rows) / 3
        )


def predict_power_kw(result: DataFrame, data_dir: str) -> None:
    rows = _collect_scored_connectors(result, data_dir)
    feature_cols = ("connector_type", "power_type", "voltage", "amperage")
    assert all(
        row["label_kw"]
        == (row["power_kw"] if 0 < (row["power_kw"] or 0) <= 1000 else None)
        for row in rows
    )
    assert all(0 <= row["predicted_kw"] <= 1000 for row in rows)
    train_labels, holdout_rows = _split_train_holdout(
        rows, "label_kw", "predicted_kw", *feature_cols
    )
    if len(holdout_rows) >= 100:
        median = statistics.median(train_labels)
        total_abs_error = sum(
            abs(row["predicted_kw"] - float(row["label_kw"])) for row in holdout_rows
        )
        assert (
            total_abs_error
            <= sum(abs(row["label_kw"] - median) for row in holdout_rows) / 2
        )


def forecast_commissioning(result: DataFrame, data_dir: str) -> None:
    commissioning_sql = f"""WITH {SITES_CTE} SELECT county, date_trunc('month', commissioned)::DATE FROM sites
        WHERE country_code = 'US' AND county IS NOT NULL AND commissioned IS NOT NULL"""
    counts = Counter(fetch_sql_rows(data_dir, commissioning_sql))
    rows = collect_records(result)
    states = {county for county, month in counts if month.year < 2024}
    assert_rows_equal(
        [(row["county"], str(row["month"])) for row in rows],
        [
            (county, f"2024-{month:02d}-01")
            for county in states
            for month in range(1, 13)
        ],
    )
    assert all(
        row["actual_sites"] == counts[row["county"], row["month"]] for row in rows
    )
    assert all(0 <= row["forecast_sites"] < math.inf for row in rows)
    if sum(row["actual_sites"] for row in rows) >= 30:
        seasonal_naive_errors = (
            counts[row["county"], row["month"].replace(year=2023)] - row["actual_sites"]
            for row in rows
        )
        forecast_errors = (row["forecast_sites"] - row["actual_sites"] for row in rows)
        assert sum(error**2 for error in forecast_errors) <= sum(
            error**2 for error in seasonal_naive_errors
        )


def connector_anomalies(result: DataFrame, data_dir: str) -> None:
    """Check that each connector has a unique rank, ordered by descending score."""
    rows = sorted(
        _collect_scored_connectors(result, data_dir), key=lambda row: row["rank"]
    )
    assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
    assert all(
        higher["score"] >= lower["score"] >= 0 for higher, lower in pairwise(rows)
    )
