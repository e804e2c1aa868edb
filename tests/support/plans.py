"""Helpers for inspecting executed query plans and detecting operations that fail at scale."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UNSCALABLE_PLAN_PATTERNS = {
    "a join of all rows with all rows": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a window over a whole table": r"windowspecdefinition\((?:[^ ,]+ (?:ASC|DESC)|specified)",
    "row-at-a-time Python": r"BatchEvalPython",
}


@contextmanager
def capture_job_ids(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(job_group, "")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def count_input_rows(spark: SparkSession, job_ids: list[int]) -> int:
    """Return the number of rows the given jobs read from files and databases."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


class PlanRecorder:
    """Records all physical plans executed after its creation, including writes and micro-batches."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        latest_execution = next(self._newest_first(), None)
        self.last_seen = latest_execution.executionId() if latest_execution else -1

    def faults(self) -> list[str]:
        plans = self.plans()
        return [
            issue
            for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
            if re.search(pattern, plans)
        ]

    def plans(self) -> str:
        plans = ""
        for execution in self._newest_first():
            if execution.executionId() <= self.last_seen:
                break
            plans += execution.physicalPlanDescription()
        return plans

    def _newest_first(self):
        self.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            self.spark._jsparkSession.sharedState().statusStore().executionsList()
        )
        return (executions.apply(index) for index in reversed(range(executions.size())))
