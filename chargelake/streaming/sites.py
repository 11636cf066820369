"""Streaming jobs that track one version per site: either the latest or the first seen."""

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import ArrayType

from chargelake.functions.charging import (
    DEFAULT_COUNTRY,
    array_size_or_zero,
    derive_location_status,
    power_band_sql,
)
from chargelake.operators.hot_keys import look_up
from chargelake.operators.reduce import adjust_counts, first_per_key
from chargelake.operators.staging import stage_with_metrics
from chargelake.operators.zones import ZoneIndex
from chargelake.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    VERSION_ORDER,
    build_schema,
)
from chargelake.sources.clustering import Clustering
from chargelake.sources.dataset import Dataset
from chargelake.sources.files import generate_unique_name
from chargelake.sources.lakehouse import Lakehouse
from chargelake.streaming.jobs import StreamJob
from chargelake.streaming.keyed_table import MergeOnReadTable
from chargelake.streaming.replay import replay_feed, select_document_fields

_LATEST_SITE_SCHEMA = build_schema(
    id=BIGINT,
    delivery_id=BIGINT,
    fetched_at=TIMESTAMP,
    uuid=STRING,
    numberofpoints=BIGINT,
    country_code=STRING,
    county=STRING,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    operator=STRING,
    status=STRING,
    connection_count=INT,
)
_NEW_SITE_SCHEMA = build_schema(
    uuid=STRING,
    id=BIGINT,
    fetched_at=TIMESTAMP,
    delivery_id=BIGINT,
    operator=STRING,
    timezone=STRING,
)
_SITE_BANDS_SCHEMA = build_schema(
    id=BIGINT,
    fetched_at=TIMESTAMP,
    delivery_id=BIGINT,
    county=STRING,
    bands=ArrayType(STRING),
)
_BAND_COUNT_SCHEMA = build_schema(
    county=STRING, power_category=STRING, charger_count=BIGINT
)
_CLUSTER_BY_UUID = Clustering("uuid")


class LatestSites(StreamJob):
    """Maintain the latest version of each site. A late delivery never overwrites a newer one."""

    name = "newest_sites"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self._sites = MergeOnReadTable(lake, self.name, _LATEST_SITE_SCHEMA, ["id"])

    def prepare(self, df: DataFrame) -> DataFrame:
        fields = {
            "country_code": col("addressinfo.country.isocode"),
            "county": col("addressinfo.stateorprovince"),
            "city": col("addressinfo.town"),
            "latitude": col("addressinfo.latitude"),
            "longitude": col("addressinfo.longitude"),
            "operator": col("operatorinfo.title"),
            "status": derive_location_status("statustype.title"),
            "connection_count": array_size_or_zero("connections.id"),
        }
        return df.withColumns(fields).select(_LATEST_SITE_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sites.merge(batch_id, batch_df, VERSION_ORDER, keep_last=True)

    def read(self) -> DataFrame:
        return self._sites.read()


class NewSites(StreamJob):
    """Track UUIDs missing from `locations`, keeping the earliest fetched version of each with its time zone."""

    name = "new_sites"

    def __init__(self, lake: Lakehouse, locations: DataFrame, zones: ZoneIndex):
        super().__init__(lake)
        self._known = _get_known_uuids(lake, locations)
        self._zones = zones
        self._sites = MergeOnReadTable(lake, self.name, _NEW_SITE_SCHEMA, ["uuid"])

    def prepare(self, df: DataFrame) -> DataFrame:
        fields = (
            "operatorinfo.title AS operator",
            "addressinfo.latitude",
            "addressinfo.longitude",
        )
        return df.filter("uuid IS NOT NULL").selectExpr(
            "uuid", "id", *VERSION_ORDER, *fields
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sites.has_batch(batch_id):
            return
        first_versions = stage_with_metrics(
            first_per_key(batch_df, ["uuid"], VERSION_ORDER)
        )
        known_uuids = look_up(
            self._known.filter(_CLUSTER_BY_UUID.clusters_of(first_versions.rows)),
            first_versions,
            ["uuid"],
            "left_semi",
        )
        new_sites = self._zones.with_timezone(
            first_versions.rows.join(known_uuids, "uuid", "left_anti"),
            "latitude",
            "longitude",
        )
        self._sites.merge(batch_id, new_sites, VERSION_ORDER, keep_last=False)

    def read(self) -> DataFrame:
        return (
            self._sites.read()
            .withColumnRenamed("fetched_at", "first_seen_at")
            .drop("delivery_id")
        )


def _get_known_uuids(lake: Lakehouse, locations: DataFrame) -> DataFrame:
    """Return the distinct location UUIDs, cached in a clustered table until the input files change."""
    files = sorted(locations.inputFiles())
    load_id = (
        sha256(repr((files, locations.count())).encode()).hexdigest()[:16]
        if files
        else generate_unique_name()
    )
    table = lake.table("live", "known_uuids")
    if not table.holds_load(load_id):
        table.replace(
            _CLUSTER_BY_UUID.arranged(
                locations.selectExpr("source_location_id AS uuid").distinct()
            ),
            load_id,
        )
    return table.read()


class PowerBands(StreamJob):
    """Maintain a country's connector counts per state and power band, using the latest version of each site."""

    name = "power_bands"

    def __init__(self, lake: Lakehouse, country: str = DEFAULT_COUNTRY):
        super().__init__(lake)
        self._country = country
        self._sites = MergeOnReadTable(
            lake, "power_band_sites", _SITE_BANDS_SCHEMA, ["id"]
        )
        self._counts = lake.table("live", self.name).create(_BAND_COUNT_SCHEMA)

    def prepare(self, df: DataFrame) -> DataFrame:
        # Keep sites in other countries, with null bands, so counts are retracted when a site leaves the country.
        bands = expr(
            f"transform(array_compact(connections), connection -> {power_band_sql('connection.powerkw')})"
        )
        in_country_bands = when(
            col("addressinfo.country.isocode") == self._country, bands
        ).alias("bands")
        return df.select(
            "id",
            *VERSION_ORDER,
            col("addressinfo.stateorprovince").alias("county"),
            in_country_bands,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._counts.has_load(f"batch_{batch_id}"):
            return
        self._sites.merge(batch_id, batch_df, VERSION_ORDER, keep_last=True)
        new_versions = stage_with_metrics(self._sites.written_by(batch_id))
        old_versions = self._sites.read(among=new_versions, before=batch_id)
        signed_versions = new_versions.rows.selectExpr(
            "*", "1L AS charger_count"
        ).union(old_versions.selectExpr("*", "-1L"))
        deltas = signed_versions.selectExpr(
            "county", "explode(bands) AS power_category", "charger_count"
        )
        self._counts.replace(
            adjust_counts(self._counts.read(), deltas, "charger_count"),
            f"batch_{batch_id}",
        )

    def read(self) -> DataFrame:
        return self._counts.read()


def stream_site_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed, upserting the latest version of each site into a table.

    Versions are ordered by fetch time and then by delivery ID, so the result is independent of arrival order.
    """
    feed = Dataset(spark, data_dir).feed.drop("generalcomments", "usercomments")
    return replay_feed(Lakehouse.temporary(spark), feed, LatestSites)


def stream_new_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed into a table of sites that are not yet in the silver layer.

    Each row holds the site's earliest fetched version and its time zone. A late delivery with an earlier
    fetch time replaces the stored row.
    """
    dataset = Dataset(spark, data_dir)
    job_factory = partial(
        NewSites, locations=dataset.locations, zones=ZoneIndex.build(dataset.polygons)
    )
    return replay_feed(
        Lakehouse.temporary(spark),
        select_document_fields(dataset.feed, "uuid", "operatorinfo", "addressinfo"),
        job_factory,
    )


def stream_power_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed into live connector counts per US state and power band.

    When a site gets a newer version, the previous version's connectors are retracted from the counts.
    """
    feed = select_document_fields(
        Dataset(spark, data_dir).feed, "addressinfo", "connections"
    )
    return replay_feed(Lakehouse.temporary(spark), feed, PowerBands)
