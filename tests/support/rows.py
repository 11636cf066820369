"""Builders for small test inputs. Columns omitted from a row default to null."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargelake import schemas
from chargelake.plans.bronze import DECLARED_COLUMNS
from chargelake.schemas import BIGINT, STRING, TIMESTAMP, extend_schema
from chargelake.sources.files import Folder

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)
RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)
NEXT_RUN_TIME = RUN_TIME + timedelta(days=7)

BRONZE_SCHEMA = extend_schema(
    DECLARED_COLUMNS,
    connections_num_of_points=BIGINT,
    source_name=STRING,
    created_timestamp=STRING,
    ingest_timestamp=TIMESTAMP,
    storage_path=STRING,
)
TABLE_SCHEMAS = {
    "api_responses": schemas.API_RESPONSE_SCHEMA,
    "landed_lines": schemas.LANDED_LINE_SCHEMA,
    "poi_feed": schemas.DELIVERY_SCHEMA,
    "bronze_poi": BRONZE_SCHEMA,
    "charger_location": schemas.LOCATION,
    "charger_evse": schemas.EVSE,
    "charger_connector": schemas.CONNECTOR,
    "tz_polygons": schemas.ZONE_POLYGON_SCHEMA,
}


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_json_tree(
    spark: SparkSession, root: Path, files: Mapping[str, Iterable[dict | str]]
) -> Folder:
    """Write JSON Lines files under `root`, serializing dicts and writing strings verbatim."""
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
        (root / name).write_text(
            "".join(f"{text}\n" for text in texts), encoding="utf-8"
        )
    return Folder(spark, str(root))


def ring(*vertices: tuple[float | None, float | None]) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in vertices]


def make_box_ring(west: float, south: float, east: float, north: float) -> list[dict]:
    return ring(
        (west, south), (east, south), (east, north), (west, north), (west, south)
    )


def make_polygon(
    polygon_id: int, zone_name: str, *rings: list[dict] | None, offset: int = 0
) -> dict:
    return {
        "polygon_id": polygon_id,
        "zone_name": zone_name,
        "utc_offset_minutes": offset,
        "rings": list(rings),
    }


def make_single_zone_df(spark: SparkSession) -> DataFrame:
    return make_dataframe(
        spark,
        schemas.ZONE_POLYGON_SCHEMA,
        [make_polygon(1, "Plains", make_box_ring(-110, 30, -90, 50))],
    )


def make_bronze_row(site_id: int, position: int = 1, **overrides) -> dict:
    defaults = {
        "uuid": f"site-{site_id}",
        "addressinfo_id": site_id,
        "created_timestamp": "2025-01-01T00:00:00Z",
    }
    return {
        "id": site_id,
        "connections_num_of_points": position,
        **defaults,
        **overrides,
    }


def make_delivery(
    delivery_id: int,
    site_id: int,
    offset_minutes: float,
    status: str | None = "Operational",
    **overrides,
) -> dict:
    """Build a feed record for a site, both fetched and received `offset_minutes` after START_TIME."""
    timestamp = START_TIME + timedelta(minutes=offset_minutes)
    time_fields = {"fetched_at": timestamp, "received_at": timestamp}
    return {
        "delivery_id": delivery_id,
        "id": site_id,
        **time_fields,
        "statustype": {"title": status},
        **overrides,
    }


def make_response(
    response_id: int,
    body: list | str | None,
    status: int | None = 200,
    run_at: datetime = START_TIME,
) -> dict:
    text = json.dumps(body, ensure_ascii=False) if isinstance(body, list) else body
    return {
        "response_id": response_id,
        "run_at": run_at,
        "country_code": "US",
        "status_code": status,
        "body": text,
    }
