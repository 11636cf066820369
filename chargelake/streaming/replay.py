"""Backfill a streaming job's tables by replaying recorded data in its original arrival order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from chargelake.operators.ranges import range_partition_id
from chargelake.schemas import VERSION_ORDER
from chargelake.sources.files import Folder
from chargelake.sources.lakehouse import Lakehouse
from chargelake.streaming.jobs import StreamJob, stream_deliveries

NUM_WAVES = 3

# Recordings are partitioned by wave. Each partition directory is named with this prefix and the wave number.
WAVE_PREFIX = "wave="

JobFactory = Callable[[Lakehouse], StreamJob]


def assign_wave(feed: DataFrame, num_waves: int = NUM_WAVES) -> Column:
    """Return each delivery's zero-based wave number. Waves are similar in size even if arrival times are skewed."""
    return range_partition_id(feed, ["received_at", "delivery_id"], num_waves)


def replay(
    lake: Lakehouse,
    recording_dir: Folder,
    job_factory: JobFactory,
    read_stream: Callable[[Folder], DataFrame],
) -> DataFrame:
    """Move recorded waves into a job's input directory one at a time and return the job's result.

    The job stops after each wave and restarts from its checkpoint for the next.
    """
    job = job_factory(lake)
    input_dir = lake.folder("inbox", job.name).create()
    waves = [
        int(name.removeprefix(WAVE_PREFIX))
        for name in recording_dir.names()
        if name.startswith(WAVE_PREFIX)
    ]
    for wave in sorted(waves):
        (recording_dir / f"{WAVE_PREFIX}{wave}").move_to(input_dir / f"wave-{wave}")
        job = job_factory(lake.reopened())
        job.start(read_stream(input_dir)).awaitTermination()
    return job.read()


def replay_feed(
    lake: Lakehouse,
    feed: DataFrame,
    job_factory: JobFactory,
    num_waves: int = NUM_WAVES,
) -> DataFrame:
    """Replay deliveries through a job in waves ordered by `received_at` and return the job's result."""
    recording_dir = lake.work_folder()
    feed.withColumn("wave", assign_wave(feed, num_waves)).write.partitionBy(
        "wave"
    ).parquet(recording_dir.path)
    return replay(
        lake,
        recording_dir,
        job_factory,
        lambda input_dir: stream_deliveries(input_dir).select(feed.columns),
    )


def select_document_fields(feed: DataFrame, *fields: str) -> DataFrame:
    """Select the delivery metadata and the given document fields, so a replay copies only what its job reads."""
    return feed.select("id", *VERSION_ORDER, "received_at", *fields)
