"""Measure how many records Spark reads, using the session's task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows each stage in the block read from storage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForGroup(job_group)
    counts += {
        stage_id: count
        for job_id in job_ids
        for stage_id, count in _rows_per_stage(sc, job_id).items()
    }.values()


def _rows_per_stage(sc: SparkContext, job_id: int) -> dict[int, int]:
    """Return the job's input record counts by stage ID.

    In a long session, the status store evicts skipped stages first, regardless of age. They read no rows and can be
    ignored, but every stage that ran must still have its metrics.
    """
    status_store = sc._jsc.sc().statusStore()
    attempts = {}
    for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
        try:
            attempts[stage_id] = status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise
    completed_count = sum(
        attempt.status().name() == "COMPLETE" for attempt in attempts.values()
    )
    assert (
        completed_count >= status_store.job(job_id).numCompletedStages()
    ), f"the metrics of a stage of job {job_id} are gone"
    return {stage_id: attempt.inputRecords() for stage_id, attempt in attempts.items()}
