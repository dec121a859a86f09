"""Capture a job's executed plans and metrics from the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager


class RecordedMetrics:
    """Plan nodes and aggregated task metrics for all recorded queries."""

    def __init__(self):
        self.nodes = []
        self.totals = Counter()
        self.shuffled_bytes = 0

    def add(self, event):
        stack = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        while stack:
            self.nodes.append(stack.pop())
            stack += self.nodes[-1].pop("children")
        if event["Event"] == "SparkListenerTaskEnd":
            for metric in event["Task Info"]["Accumulables"]:
                if metric["Name"] == "number of output rows":
                    self.totals[metric["ID"]] += int(metric["Update"])
                elif metric["Name"] == "internal.metrics.shuffle.write.bytesWritten":
                    self.shuffled_bytes += int(metric["Update"])

    def operators(self):
        return {node["nodeName"] for node in self.nodes}

    def rows_scanned(self, path):
        scans = [
            node for node in self.nodes if path in node["metadata"].get("Location", "")
        ]
        accumulator_ids = {
            metric["accumulatorId"] for node in scans for metric in node["metrics"]
        }
        return sum(self.totals[accumulator_id] for accumulator_id in accumulator_ids)


@contextmanager
def recorded(spark, folder):
    """Log Spark events to ``folder``. The yielded metrics are populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = RecordedMetrics()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events", encoding="utf-8") as log_file:
        for line in log_file:
            metrics.add(json.loads(line))
