"""Collect per-task metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    """Metrics for one task: shuffle records read and written, result size, and shuffle bytes written."""

    rows_received: int
    rows_sent: int
    result_bytes: int
    bytes_sent: int


@contextmanager
def recording_tasks(spark, folder: Path) -> Iterator[list[Task]]:
    """Record metrics for the tasks that run inside the block. The yielded list is populated on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    tasks = []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "tasks").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            shuffle_read = metrics["Shuffle Read Metrics"]
            shuffle_write = metrics["Shuffle Write Metrics"]
            row_counts = (
                shuffle_read["Total Records Read"],
                shuffle_write["Shuffle Records Written"],
            )
            tasks.append(
                Task(
                    *row_counts,
                    metrics["Result Size"],
                    shuffle_write["Shuffle Bytes Written"],
                )
            )
