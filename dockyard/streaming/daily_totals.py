"""Daily sales summary kept current while order files stream in.

Each micro-batch runs the event-driven intake for orders, then computes the
summary of the dates that changed.  The summary notes which version of the
orders table it describes, and comes into force together with that note.  So
after a stop at any point, the next run finds every date it still has to catch
up with by comparing the two versions, old dates of moved orders included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dockyard.plans.analytics import daily_order_totals_of
from dockyard.sinks.layouts import Layout
from dockyard.sinks.tables import TableStore, stored_schema
from dockyard.specs import ORDERS
from dockyard.streaming.ingest import start_ingest_stream

SUMMARY_SCHEMA = "date date, orders bigint, customers bigint, revenue double, priced_orders bigint, avg_amount double, day date"
SUMMARY_COLUMNS = ("date", "orders", "customers", "revenue", "priced_orders", "avg_amount")


def _layout(store: TableStore) -> Layout:
    return Layout(f"{store.root}/summary/daily_order_totals")


def refresh_daily_totals(store: TableStore) -> None:
    """Bring the summary up to the stored orders table as it stands."""
    summary, orders = _layout(store), store.layout(ORDERS)
    version = orders.current()
    changed = orders.changed_since(int(summary.current().note or 0), version)
    if not changed:
        return
    rows = orders.read(store.spark, stored_schema(ORDERS), version, only=changed)
    fresh = daily_order_totals_of(rows).withColumn("day", F.col("date"))
    write = summary.new_write()
    fresh.repartition("day").write.partitionBy("day").parquet(f"{summary.data}/{write}")
    summary.commit(write, [f"day={name.partition('=')[2]}" for name in changed], note=str(version.number))


def start_daily_totals_stream(spark: SparkSession, folder: str, source: str, root: str, checkpoint: str,
                              max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Start loading order files from notifications and keeping the summary current."""
    store = TableStore(spark, root)
    return start_ingest_stream(spark, folder, source, root, checkpoint, datasets=(ORDERS.name,),
                               max_files_per_trigger=max_files_per_trigger, after_batch=lambda: refresh_daily_totals(store))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """The summary as it stands."""
    return _layout(TableStore(spark, root)).read(spark, StructType.fromDDL(SUMMARY_SCHEMA)).select(*SUMMARY_COLUMNS)
