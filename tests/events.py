"""Helpers for capturing and inspecting the Spark event log of a single action."""

import json
import uuid


def capture_spark_events(spark, action, log_dir):
    """Run ``action`` and return all events that Spark logs for it."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return [json.loads(line) for line in (log_dir / log_name).read_text().splitlines()]


def task_metrics(spark, action, log_dir):
    """Run ``action`` and return the metrics of each task."""
    return [
        event["Task Metrics"]
        for event in capture_spark_events(spark, action, log_dir)
        if "Task Metrics" in event
    ]


def broadcast_row_counts(spark, action, log_dir):
    """Run ``action`` and return the row count of each broadcast exchange."""

    def find_accumulator_ids(node):
        if node["nodeName"] == "BroadcastExchange":
            yield from (
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            )
        for child in node["children"]:
            yield from find_accumulator_ids(child)

    events = capture_spark_events(spark, action, log_dir)
    acc_ids = {
        acc_id
        for event in events
        if "sparkPlanInfo" in event
        for acc_id in find_accumulator_ids(event["sparkPlanInfo"])
    }
    return [
        count
        for event in events
        for acc_id, count in event.get("accumUpdates", [])
        if acc_id in acc_ids
    ]
