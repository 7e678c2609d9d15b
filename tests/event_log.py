"""Capture query plans and task metrics for a block of code from the test session's event log."""

import json
import uuid
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def logging_settings(log_dir):
    excluded = [
        f"SparkListener{name}"
        for name in ("TaskStart", "StageSubmitted", "StageCompleted")
    ]
    excluded += [
        f"org.apache.spark.sql.execution.ui.SparkListener{name}"
        for name in ("SQLAdaptiveExecutionUpdate", "SQLAdaptiveSQLMetricUpdates")
    ]
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(excluded),
    }


class EventLogCapture:
    """Physical plans of the captured SQL executions, and task metrics grouped by stage."""

    def __init__(self):
        self.plans, self.stages = [], defaultdict(list)

    def total(self, group, metric):
        return sum(
            task[group][metric] for tasks in self.stages.values() for task in tasks
        )

    @property
    def rows_read(self):
        return self.total("Input Metrics", "Records Read")

    @property
    def shuffled_rows(self):
        return self.total("Shuffle Write Metrics", "Shuffle Records Written")

    @property
    def slow_paths(self):
        return [op for op in SLOW_OPERATORS if any(op in plan for plan in self.plans)]

    def pushed_filters(self, location):
        """Return the pushed-down filters of each file scan whose path contains ``location``."""
        scans = (
            node
            for plan in self.plans
            for node in plan.split("\n\n")
            if "Location:" in node
        )
        return [
            scan.partition("PushedFilters: ")[2].partition("\n")[0]
            for scan in scans
            if location in scan.partition("Location:")[2].partition("\n")[0]
        ]

    def _read(self, lines, tag):
        tagged_stage_ids = set()
        for line in lines:
            is_task_end = line.startswith(b'{"Event":"SparkListenerTaskEnd"')
            if not line.endswith(b"\n") or not (is_task_end or tag.encode() in line):
                continue
            event = json.loads(line)
            tagged_stage_ids.update(event.get("Stage IDs", ()))
            if event["Event"].endswith("SQLExecutionStart"):
                self.plans.append(event["physicalPlanDescription"])
            elif (
                is_task_end
                and event["Stage ID"] in tagged_stage_ids
                and "Task Metrics" in event
            ):
                self.stages[event["Stage ID"]].append(event["Task Metrics"])


@contextmanager
def recorded(spark):
    """Capture events from this thread and any streams it starts; results are populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    capture = EventLogCapture()
    (log_path,) = Path(sc.getConf().get("spark.eventLog.dir")).glob("[!.]*")
    start_offset = log_path.stat().st_size
    sc.addJobTag(tag)
    try:
        yield capture
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    with log_path.open("rb") as log:
        log.seek(start_offset)
        capture._read(log, tag)
