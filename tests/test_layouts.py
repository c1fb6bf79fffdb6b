"""Tables behind a pointer: merges, readers, the catalog, purges and derived tables across stops."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from dockyard.sinks import fs
from dockyard.sinks.tables import TableStore
from dockyard.specs import ORDERS, PRODUCTS
from dockyard.streaming import daily_totals


def orders(spark, *rows):
    """Made-up orders: (order_id, date, amount)."""
    frame = spark.createDataFrame(list(rows), "order_id string, day string, total_amount double")
    return frame.select(F.lit(1).alias("order_num"), "order_id", F.lit("u").alias("user_id"),
                        F.lit(None).cast("timestamp").alias("order_timestamp"), "total_amount", F.col("day").cast("date").alias("date"))


def amounts(rows):
    return {row["order_id"]: row["total_amount"] for row in rows.collect()}


@pytest.fixture
def store(spark):
    """A store of three orders on two dates."""
    made = TableStore(spark, tempfile.mkdtemp(prefix="dockyard-layouts-"), database="layouts_test")
    made.merge(orders(spark, ("a", "2025-03-01", 1.0), ("b", "2025-03-02", 2.0), ("c", "2025-03-02", 3.0)), ORDERS)
    return made


def test_a_merge_writes_only_touched_partitions(spark, store):
    first = store.layout(ORDERS).current()
    store.merge(orders(spark, ("b", "2025-03-02", 20.0)), ORDERS)
    second = store.layout(ORDERS).current()
    assert second.folders["date=2025-03-01"] == first.folders["date=2025-03-01"]
    assert fs.child_dirs(f"{store.layout(ORDERS).data}/{second.folders['date=2025-03-02']}") == ["date=2025-03-02"]
    assert amounts(store.read(ORDERS)) == {"a": 1.0, "b": 20.0, "c": 3.0}


def test_a_purge_keeps_what_an_open_reader_needs(spark, store):
    with store.reading(ORDERS) as rows:
        store.merge(orders(spark, ("b", "2025-03-02", 20.0)), ORDERS)
        store.purge([ORDERS])
        assert amounts(rows) == {"a": 1.0, "b": 2.0, "c": 3.0}
        assert amounts(store.read(ORDERS))["b"] == 20.0
    assert len(store.layout(ORDERS).unneeded()) == 1
    store.purge([ORDERS])
    assert amounts(store.read(ORDERS)) == {"a": 1.0, "b": 20.0, "c": 3.0}


def test_files_of_earlier_runs_are_never_removed(spark, store, monkeypatch):
    store.merge(orders(spark, ("b", "2025-03-02", 20.0)), ORDERS)
    monkeypatch.setattr(fs, "_made", set())
    left = store.purge([ORDERS])
    assert len(left) == 1 and fs.exists(left[0])
    with pytest.raises(PermissionError):
        fs.delete_dir(left[0])


def test_the_catalog_follows_without_dropping_the_table(spark, store):
    by_name = lambda: amounts(spark.table("layouts_test.orders"))
    store.merge(spark.createDataFrame([("1", "2", "food", "tea")], "product_id string, department_id string, department string, product_name string"), PRODUCTS)
    store.register([ORDERS, PRODUCTS])
    assert by_name() == {"a": 1.0, "b": 2.0, "c": 3.0}
    spark.sql("ALTER TABLE layouts_test.orders SET TBLPROPERTIES ('note'='still here')")
    store.merge(orders(spark, ("a", None, 9.0), ("d", "2025-03-03", 4.0)), ORDERS)
    store.register([ORDERS, PRODUCTS])
    assert by_name() == {"a": 9.0, "b": 2.0, "c": 3.0, "d": 4.0}
    assert "date=2025-03-01" not in {row[0] for row in spark.sql("SHOW PARTITIONS layouts_test.orders").collect()}
    assert "note" in {row["key"] for row in spark.sql("SHOW TBLPROPERTIES layouts_test.orders").collect()}
    assert spark.table("layouts_test.products").count() == 1


def test_rows_of_a_new_table_are_computed_once(spark, store):
    computed = spark.sparkContext.accumulator(0)

    def noted(amount):
        computed.add(1)
        return amount

    rows = orders(spark, ("a", "2025-03-01", 1.0), ("b", "2025-03-02", 2.0), ("c", None, 3.0))
    fresh = TableStore(spark, f"{store.root}-new")
    fresh.merge(rows.withColumn("total_amount", F.udf(noted, "double")("total_amount")), ORDERS)
    assert computed.value == fresh.read(ORDERS).count() == 3
