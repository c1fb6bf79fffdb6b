"""Strict notifications, late deliveries and odd rows of the learned jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from dockyard.plans import loads
from dockyard.streaming import counts

EVENT = '{"time":"2025-04-01T00:00:00Z","detail":{"bucket":{"name":"b"},"object":{"key":"raw/orders/x.xlsx"}}}'


def test_a_late_delivery_counts_once(spark):
    source, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    batches = [[("a", start)], [("b", start + dt.timedelta(days=40))], [("a", start + dt.timedelta(days=41)), ("c", start)]]
    for number, batch in enumerate(batches):
        frame = spark.createDataFrame([(event, when, EVENT) for event, when in batch], "event_id string, received_at timestamp, payload string")
        frame.coalesce(1).write.mode("append").parquet(source)
        counts.start_event_counts_stream(spark, source, root, os.path.join(root, "checkpoint")).awaitTermination()
    assert counts.running_counts(spark, root).agg(F.sum("events")).first()[0] == 3
