"""Running notification counts per hour and dataset.

Each event id counts once, at its first delivery.  The ids already counted
are kept in the stream's state store (checkpointed with the stream), so a
redelivery in any later micro-batch is dropped.  Each micro-batch writes its
partial counts to ``counts/batch=<id>`` (replaced if the batch is replayed);
the running totals are the sum of the partials.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dockyard.functions.calendar import utc_hour_start
from dockyard.functions.keys import route_dataset
from dockyard.operators.events import parse_payload
from dockyard.plans.curate import EVENTS_SQL, ROUTE_SQL, with_sql
from dockyard.streaming.ingest import notification_stream

FIRST_DELIVERY_SCHEMA = "event_id string, received_at timestamp, payload string"
SEEN_STATE_SCHEMA = "seen boolean"


def _first_delivery(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the earliest delivery of an event id the first time the id is seen."""
    rows = pd.concat(list(batches), ignore_index=True)
    if state.exists or rows.empty:
        return
    first = rows.sort_values(["received_at", "payload"], kind="stable").head(1)
    state.update((True,))
    yield first[["event_id", "received_at", "payload"]]


def first_deliveries_stream(events: DataFrame) -> DataFrame:
    """The first delivery of every event id, once, across micro-batches.

    Ids are never forgotten, however late a delivery is; on long streams keep
    them on disk with Spark's RocksDB state store."""
    from dockyard.session import ship_package

    ship_package(events.sparkSession)
    return events.groupBy("event_id").applyInPandasWithState(
        _first_delivery, FIRST_DELIVERY_SCHEMA, SEEN_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def hourly_counts(firsts: DataFrame) -> DataFrame:
    """Events per UTC hour of first delivery and routed dataset (null if malformed or unrouted)."""
    parsed = parse_payload(firsts)
    dataset = F.when(~F.col("malformed"), route_dataset(F.col("object_key")))
    return parsed.groupBy(utc_hour_start(F.col("received_at")).alias("hour"), dataset.alias("dataset")).agg(
        F.count(F.lit(1)).alias("events")
    )


def start_event_counts_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                              max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Start counting notifications per hour and dataset into ``root``/counts."""
    firsts = first_deliveries_stream(notification_stream(spark, source, max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        (hourly_counts(batch).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{root}/counts"))

    return (firsts.writeStream.outputMode("append").foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def running_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current totals: the sum of all micro-batches' partial counts."""
    return spark.read.parquet(f"{root}/counts").groupBy("hour", "dataset").agg(
        F.sum("events").cast("bigint").alias("events")
    )


# Reference SQL (DuckDB) for the tests: the final totals over all notifications.
EVENT_COUNTS_SQL = with_sql(EVENTS_SQL, select=f"""
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour,
       CASE WHEN bucket IS NOT NULL AND object_key IS NOT NULL THEN {ROUTE_SQL.format(k='object_key')} END AS dataset,
       count(*) AS events
FROM first_events GROUP BY ALL""")
