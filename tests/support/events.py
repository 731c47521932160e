"""Capture Spark execution metrics from an event log scoped to a block of code."""

import json
from contextlib import contextmanager
from pathlib import Path
from tempfile import mkdtemp


class CapturedEvents:
    """Spark listener events from a `recording` block, available only after the block exits."""

    def __init__(self):
        self.events = []

    def _of(self, event_type):
        return [event for event in self.events if event["Event"].endswith(event_type)]

    @property
    def jobs(self):
        return len(self._of("JobStart"))

    @property
    def shuffled_bytes(self):
        task_metrics = [
            event["Task Metrics"]
            for event in self._of("TaskEnd")
            if "Task Metrics" in event
        ]
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        )

    def rows_per_task(self, predicate):
        """Return the per-task output row counts of the plan nodes that match `predicate`."""
        nodes, accumulator_ids = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ], set()
        for node in nodes:
            nodes += node["children"]
            if predicate(node):
                accumulator_ids |= {
                    m["accumulatorId"]
                    for m in node["metrics"]
                    if m["name"] == "number of output rows"
                }
        updates = (
            update
            for event in self._of("TaskEnd")
            for update in event["Task Info"]["Accumulables"]
        )
        return [
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        ]

    def rows_read(self, table_name=""):
        """Return the number of rows read by Parquet scans of `table_name`, or of all tables by default."""
        return sum(
            self.rows_per_task(
                lambda node: table_name in node["metadata"].get("Location", ())
            )
        )


@contextmanager
def recording(spark, scratch):
    captured = CapturedEvents()
    log_dir = Path(mkdtemp(dir=scratch))
    sc = spark._jsc.sc()
    jvm = spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield captured
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    captured.events = list(
        map(json.loads, (log_dir / "block").read_text().splitlines())
    )
