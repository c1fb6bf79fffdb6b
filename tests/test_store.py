"""Stored loads: the tables, rejects and counts written to disk equal the
declarative results, however the files are grouped into commits."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dockyard.operators import rows as row_ops
from dockyard.plans import loads
from dockyard.plans import store as stored
from dockyard.plans.curate import gated, listing_plan, zone
from dockyard.sinks import fs
from dockyard.sinks.tables import TableStore
from dockyard.specs import ORDER_ITEMS, ORDERS, PRODUCTS
from tests.conftest import scale_folder


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def odd():
    return scale_folder("odd")


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="dockyard-store-"))


@pytest.mark.parametrize("spec", [PRODUCTS, ORDERS, ORDER_ITEMS], ids=lambda s: s.name)
def test_one_commit_per_file_equals_one_commit(spark, odd, spec):
    z = zone(spark, odd)
    units = row_ops.listing_units(gated(z), spec)
    one, per_file = _store(spark), _store(spark)
    c1 = stored.load(one, z, spec, units)
    c2 = stored.load(per_file, z, spec, units, commit_every=1)
    expected = listing_plan(z, spec).table()
    assert _rows(one.read(spec), spec.columns) == _rows(expected, spec.columns)
    assert _rows(per_file.read(spec), spec.columns) == _rows(expected, spec.columns)
    assert _rows(c1, stored.COUNT_COLUMNS) == _rows(c2, stored.COUNT_COLUMNS)


def test_replay_changes_nothing_and_repeats_no_reject(spark, odd):
    z = zone(spark, odd)
    units = row_ops.listing_units(gated(z), ORDERS)
    st = _store(spark)
    stored.load(st, z, ORDERS, units)
    first = _rows(st.read(ORDERS), ORDERS.columns)
    first_rejects = st.read_rejects(ORDERS).count()
    stored.load(st, z, ORDERS, units)
    assert _rows(st.read(ORDERS), ORDERS.columns) == first
    assert st.read_rejects(ORDERS).count() == first_rejects


def test_loading_one_file_reads_only_its_rows(spark, odd, monkeypatch):
    z = zone(spark, odd)
    units = row_ops.listing_units(gated(z), ORDERS)
    file_id = units.agg(F.min("file_id")).first()[0]
    read, bind = [], row_ops.bind_rows
    monkeypatch.setattr(row_ops, "bind_rows", lambda rows, *rest: read.append(rows) or bind(rows, *rest))
    stored.load(_store(spark), z, ORDERS, units.filter(F.col("file_id") == file_id))
    assert {row["file_id"] for rows in read for row in rows.select("file_id").distinct().collect()} == {file_id}


def test_rejects_on_disk_match_reject_log(spark, odd):
    z = zone(spark, odd)
    g = gated(z)
    st = _store(spark)
    for spec in (PRODUCTS, ORDERS, ORDER_ITEMS):
        stored.load(st, z, spec, row_ops.listing_units(g, spec))
        on_disk = st.read_rejects(spec)
        expected = listing_plan(z, spec, g).rejects()
        got = _rows(on_disk, ["file_id", "record"])
        want = _rows(expected, ["file_id", "record"])
        assert got == want


def test_moved_key_leaves_its_old_partition_and_empty_partitions_vanish(spark):
    st = _store(spark)
    schema = "order_num int, order_id string, user_id string, order_timestamp timestamp, total_amount double, date date"
    first = spark.createDataFrame(
        [(1, "a", "u", None, 1.0, None), (2, "b", "u", None, 2.0, None)], schema
    ).withColumn("date", F.when(F.col("order_id") == "a", F.lit("2025-03-01")).otherwise(F.lit("2025-03-02")).cast("date"))
    st.merge(first, ORDERS)
    # 'a' moves to 2025-03-02, leaving 2025-03-01 empty; 'c' arrives with a null date.
    second = spark.createDataFrame([(1, "a", "u", None, 5.0, None), (3, "c", "u", None, 3.0, None)], schema)
    second = second.withColumn("date", F.when(F.col("order_id") == "a", F.lit("2025-03-02").cast("date")))
    before = st.layout(ORDERS).current()
    st.merge(second, ORDERS)
    table = st.read(ORDERS)
    assert table.count() == 3
    assert table.select("order_id").distinct().count() == 3
    assert sorted(st.layout(ORDERS).current().folders) == ["date=2025-03-02", "date=__HIVE_DEFAULT_PARTITION__"]
    assert st.layout(ORDERS).changed_since(before.number) == {"date=2025-03-01", "date=2025-03-02", "date=__HIVE_DEFAULT_PARTITION__"}
    a = table.filter("order_id = 'a'").first()
    assert a.total_amount == 5.0


def test_stored_jobs_equal_declarative_jobs(spark, folder):
    assert _rows(stored.load_orders(spark, folder), ORDERS.columns) == _rows(
        loads.orders_table(spark, folder), ORDERS.columns)
    counts = {r.table_name: r.record_count for r in stored.post_load_counts(spark, folder).collect()}
    assert counts == {
        "products": loads.products_any_format_table(spark, folder).count(),
        "orders": loads.orders_table(spark, folder).count(),
        "order_items": loads.order_items_table(spark, folder).count(),
    }


def test_compaction_keeps_rows_and_leaves_one_file_per_small_partition(spark, odd):
    z = zone(spark, odd)
    st = _store(spark)
    # A fragmented layout: rows spread over six tasks, so most dates get several files.
    table = listing_plan(z, ORDER_ITEMS).table()
    layout = st.layout(ORDER_ITEMS)
    write = layout.new_write()
    table.repartition(6).write.partitionBy("date").parquet(f"{layout.data}/{write}")
    layout.commit(write)
    before = _rows(st.read(ORDER_ITEMS), ORDER_ITEMS.columns)
    files = lambda: {name: fs.folder_size(f"{layout.data}/{folder}/{name}")[1] for name, folder in layout.current().folders.items()}
    assert max(files().values()) > 1
    st.compact(ORDER_ITEMS)
    assert _rows(st.read(ORDER_ITEMS), ORDER_ITEMS.columns) == before
    assert set(files().values()) == {1}
    assert "date=__HIVE_DEFAULT_PARTITION__" in files()
