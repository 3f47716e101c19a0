"""Collect Spark read and shuffle metrics for a block of code from the event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    csv_scans: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path):
    """Yield a ``WorkMetrics`` that is populated on exit. Writes the event log under ``folder``."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    metrics = WorkMetrics()
    log_dir = folder / f"events-{uuid4().hex}"
    log_dir.mkdir()
    conf = spark_context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "measured", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "measured").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
        elif event["Event"] == "SparkListenerStageCompleted":
            metrics.csv_scans += "Scan csv" in str(event["Stage Info"]["RDD Info"])
