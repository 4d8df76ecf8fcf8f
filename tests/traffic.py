"""Test helper for measuring Spark shuffle write volume."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written across its stages."""
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert stage_ids
    # In long-running sessions, Spark evicts skipped stages from the status store first.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in retained_stage_ids
    )
