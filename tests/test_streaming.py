"""Tests for streaming jobs with late data, replayed batches and mid-batch failures."""

from datetime import timedelta
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chargelake.operators.zones import ZoneIndex
from chargelake.schemas import DELIVERY_SCHEMA, LOCATION, ZONE_POLYGON_SCHEMA
from chargelake.sources.files import Folder
from chargelake.streaming import duckdb_sql
from chargelake.streaming.deliveries import DailyActivity, DeliveryLog
from chargelake.streaming.jobs import StreamJob, stream_deliveries
from chargelake.streaming.replay import assign_wave
from chargelake.streaming.sites import LatestSites, NewSites, PowerBands
from chargelake.streaming.timelines import EditSessions, Outages, SiteHistory
from tests.support.compare import assert_matches_sql, assert_rows_equal, read_table_rows
from tests.support.failures import stopping_before_publishing
from tests.support.odd_tables import POLYGONS
from tests.support.rows import (
    START_TIME,
    make_arrow_table,
    make_delivery,
    make_dataframe,
)
from tests.support.work import rows_read


def at(minute: int):
    return START_TIME + timedelta(minutes=minute)


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a helper that writes any deliveries to one input file and runs a new job instance on the available data."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job_class: type[StreamJob], *deliveries: dict) -> StreamJob:
        if deliveries:
            pq.write_table(
                make_arrow_table(DELIVERY_SCHEMA, deliveries),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        job = job_class(lake.reopened())
        job.start(stream_deliveries(Folder(spark, str(input_dir)))).awaitTermination()
        return job

    return run_job


def apply_each_batch_twice(job: StreamJob, *batches: list[dict]) -> StreamJob:
    for batch_id, batch in enumerate(batches):
        for _ in range(2):
            job.apply(
                job.prepare(make_dataframe(job.lake.spark, DELIVERY_SCHEMA, batch)),
                batch_id,
            )
    return job


def test_streaming_results_are_independent_of_arrival_order_and_batch_size(
    spark, lake, odd_dir, tmp_path
):
    reference_sql_by_job = {
        SiteHistory(lake): duckdb_sql.SITE_HISTORY,
        Outages(lake): duckdb_sql.STREAM_OUTAGES,
        EditSessions(lake): duckdb_sql.STREAM_EDIT_SESSIONS,
        LatestSites(lake): duckdb_sql.STREAM_SITE_UPSERT,
        PowerBands(lake): duckdb_sql.STREAM_POWER_BANDS,
        DailyActivity(lake): duckdb_sql.STREAM_DAILY_ACTIVITY,
    }
    feed = read_table_rows(odd_dir, "poi_feed")
    input_dir = Folder(spark, str(tmp_path / "inbox")).create()
    for start, end in pairwise([0, 1, 90, 130, 190, len(feed)]):
        pq.write_table(
            make_arrow_table(DELIVERY_SCHEMA, feed[start:end]),
            f"{input_dir.path}/{start}.parquet",
        )

    queries = [
        job.start(
            stream_deliveries(input_dir, maxFilesPerTrigger="1"), every="1 second"
        )
        for job in reference_sql_by_job
    ]
    for query in queries:
        query.processAllAvailable()
        query.stop()
    for job, reference_sql in reference_sql_by_job.items():
        assert_matches_sql(job.read(), odd_dir, reference_sql)


@pytest.mark.parametrize("job_class", [SiteHistory, Outages, PowerBands, DeliveryLog])
def test_single_row_batch_avoids_full_history_scan(spark, lake, job_class):
    column_exprs = {
        "id": "number % 200000",
        "delivery_id": "number",
        "fetched_at": "timestamp_seconds(unix_seconds(fetched_at) - 100 * number)",
    }
    initial_df = make_dataframe(
        spark, DELIVERY_SCHEMA, [make_delivery(0, 0, 0)]
    ).selectExpr("*", "explode(sequence(1L, 400000)) AS number")
    job = job_class(lake)
    job.apply(
        job.prepare(
            initial_df.withColumns(
                {name: F.expr(expr) for name, expr in column_exprs.items()}
            )
        ),
        0,
    )
    with rows_read(spark) as row_counts:
        job.apply(
            job.prepare(
                make_dataframe(
                    spark, DELIVERY_SCHEMA, [make_delivery(0, 7, -1, "Degraded")]
                )
            ),
            1,
        )
    assert 0 < sum(row_counts) < 40_000


@pytest.mark.parametrize("last_arrival", [0, 10**7])
def test_replay_waves_are_evenly_sized_regardless_of_arrival_time_skew(
    spark, last_arrival
):
    rows = [
        make_delivery(i, 1, 0) | {"received_at": at(last_arrival * (i == 29))}
        for i in range(30)
    ]
    feed_df = make_dataframe(spark, DELIVERY_SCHEMA, rows)
    assert_rows_equal(
        feed_df.select("delivery_id", assign_wave(feed_df)),
        [(i, i // 10) for i in range(30)],
    )


def test_new_sites_are_emitted_exactly_once_after_failure_and_batch_replay(
    spark, deliver
):
    known_locations_df = make_dataframe(
        spark, LOCATION, [{"source_location_id": "known"}] * 2
    )
    make_job = partial(
        NewSites,
        locations=known_locations_df,
        zones=ZoneIndex.build(make_dataframe(spark, ZONE_POLYGON_SCHEMA, POLYGONS)),
    )
    deliver(
        make_job,
        make_delivery(1, 1, 10, uuid="known"),
        make_delivery(2, 2, 10, uuid="new"),
    )
    with stopping_before_publishing("new_sites_changes"):
        deliver(
            make_job,
            make_delivery(3, 3, 5, uuid="new"),
            make_delivery(4, 4, 20, uuid="newer"),
        )
    job = deliver(make_job)
    job.apply(
        job.prepare(
            make_dataframe(
                spark,
                DELIVERY_SCHEMA,
                [make_delivery(5, 5, 0, uuid="of a batch that is done")],
            )
        ),
        1,
    )
    assert_rows_equal(
        job.read().select("uuid", "id", "first_seen_at"),
        [("new", 3, at(5)), ("newer", 4, at(20))],
    )


def test_delivery_log_deduplicates_across_batches(lake):
    batches = (
        [make_delivery(1, 1, 0), make_delivery(1, 1, 0)],
        [make_delivery(2, 1, 90_000)],
        [],
        [make_delivery(1, 1, 0)],
    )
    assert_rows_equal(
        apply_each_batch_twice(DeliveryLog(lake), *batches)
        .read()
        .select("delivery_id"),
        [(1,), (2,)],
    )


def test_late_version_does_not_overwrite_newer_version(lake):
    first_batch = [
        make_delivery(1, 1, 10, uuid="kept"),
        make_delivery(2, 2, 10, uuid="replaced"),
    ]
    job = apply_each_batch_twice(
        LatestSites(lake),
        first_batch,
        [make_delivery(3, 1, 5), make_delivery(4, 2, 10)],
    )
    assert_rows_equal(
        job.read().select("id", "delivery_id", "uuid"), [(1, 1, "kept"), (2, 4, None)]
    )


def test_late_version_splits_outage(lake):
    first_batch = [
        make_delivery(1, 1, 0),
        make_delivery(2, 1, 10, "Degraded"),
        make_delivery(3, 1, 30, None),
    ]
    outages_df = apply_each_batch_twice(
        Outages(lake), first_batch, [make_delivery(4, 1, 20)]
    ).read()
    assert_rows_equal(
        outages_df,
        [(2, 1, at(10), at(20), "Degraded", 1), (3, 1, at(30), None, None, 1)],
    )


def test_late_version_merges_two_sessions(lake):
    first_batch = [
        make_delivery(1, 1, 0),
        make_delivery(2, 1, 60),
        make_delivery(3, 1, 91),
    ]
    sessions_df = apply_each_batch_twice(
        EditSessions(lake), first_batch, [make_delivery(4, 1, 30, "Removed")]
    ).read()
    assert_rows_equal(
        sessions_df, [(1, at(0), at(60), 3, 2), (1, at(91), at(91), 1, 1)]
    )
    assert_rows_equal(
        lake.view("live", "edit_sessions").select(sessions_df.columns), sessions_df
    )


def test_late_version_corrects_and_renumbers_stored_periods(lake):
    first_batch = [
        make_delivery(1, 1, 0, "a"),
        make_delivery(2, 1, 10, "b"),
        make_delivery(3, 1, 20, "c"),
        make_delivery(4, 1, 30, "d"),
    ]
    history_df = apply_each_batch_twice(
        SiteHistory(lake), first_batch, [make_delivery(5, 1, 20, "b")]
    ).read()
    periods_df = history_df.select("period_no", "status", "valid_from", "valid_to")
    assert_rows_equal(
        periods_df,
        [(1, "a", at(0), at(10)), (2, "b", at(10), at(30)), (3, "d", at(30), None)],
    )


def test_power_bands_retract_old_contribution_exactly_once_after_failure(deliver):
    def make_site_version(version: int, power_kw: float) -> dict:
        address = {"stateorprovince": "Dell", "country": {"isocode": "US"}}
        return make_delivery(
            version,
            1,
            version,
            addressinfo=address,
            connections=[{"powerkw": power_kw}, None],
        )

    deliver(PowerBands, make_site_version(1, 7.0))
    with stopping_before_publishing("power_bands"):
        deliver(PowerBands, make_site_version(2, 150.0))
    assert_rows_equal(
        deliver(PowerBands).read(), [("Dell", "Ultra-Rapid (> 50 kW)", 1)]
    )


def test_late_deliveries_are_quarantined_exactly_once_after_failure(deliver):
    late_delivery = make_delivery(2, 2, 0) | {"received_at": at(48 * 60 + 1)}
    with stopping_before_publishing("daily_activity"):
        deliver(
            DailyActivity,
            make_delivery(1, 1, 0) | {"received_at": at(48 * 60)},
            late_delivery,
        )
    job = deliver(DailyActivity, late_delivery)
    assert_rows_equal(job.read(), [(START_TIME.date(), None, 1, 1, 1, 0)])
    assert_rows_equal(job.read_late().select("delivery_id"), [(2,)])
