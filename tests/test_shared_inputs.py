"""Jobs bring rows together once, with no more columns than they need."""

from __future__ import annotations

import pytest

from dockyard.operators import rows as row_ops
from dockyard.plans import estimates, loads
from dockyard.plans.curate import gated, listing_plan, zone
from dockyard.specs import ALL_SPECS, ORDER_ITEMS
from tests.conftest import scale_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def nothing_small(spark):
    """Spark takes every table to be large."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_rows_of_files_are_joined_where_they_are_read(spark, folder, nothing_small):
    z = zone(spark, folder)
    bound = listing_plan(z, ORDER_ITEMS).bound
    assert "BroadcastHashJoin [file_id" in _plan(bound).split("FileScan")[0]


def test_a_table_with_chosen_columns_reads_no_others(spark, folder):
    table = loads.order_items_table(spark, folder, "product_id")
    assert table.columns == ["product_id"]
    assert "product_id#" in _plan(table) and "days_since_prior_order#" not in _plan(table)
    assert sorted(table.collect()) == sorted(loads.order_items_table(spark, folder).select("product_id").collect())


@pytest.mark.parametrize("spec", ALL_SPECS, ids=lambda s: s.name)
def test_inserted_keys_are_the_inserts_of_the_change_feed(spark, spec):
    z = zone(spark, scale_folder("odd"))
    plan = listing_plan(z, spec)
    known = plan.table(spec.key).withColumnRenamed(spec.key, "record_key").limit(3).localCheckpoint()
    keys = row_ops.loaded_rows(row_ops.keys_per_unit(plan.bound, spec))
    for existing in (None, known):
        listed = plan.actions(existing).filter("action = 'insert'").groupBy("unit").count()
        assert sorted(map(tuple, row_ops.inserted_keys(keys, existing).collect())) == sorted(map(tuple, listed.collect()))


def test_distinct_keys_per_file_never_sort_the_rows_by_file(spark, nothing_small):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "file_id bigint, key string")
    found = estimates.distinct_estimate(rows, "file_id", "key")
    assert "LeftSemi, BuildRight" in _plan(found)
    assert {r["file_id"]: r["estimate"] for r in found.collect()} == {1: 2.0, 2: 1.0}


def test_lines_per_product_are_counted_once(spark):
    bought = spark.createDataFrame([("u", "p"), ("v", "p"), ("v", "q")], "user_id string, product_id string")
    totals = estimates.heavy_products_of(bought, share=0.5)
    assert totals.inputFiles() and all("/product-lines-" in path for path in totals.inputFiles())


def test_rows_are_sorted_only_in_the_task_of_their_key(spark, folder):
    plan = listing_plan(zone(spark, folder), ORDER_ITEMS)
    table = plan.table(few_copies=True)
    before_exchange = _plan(table).split("Exchange hashpartitioning(record_key")[1]
    assert "Sort" not in before_exchange.split("FileScan")[0]
    assert sorted(map(repr, table.collect())) == sorted(map(repr, plan.table().collect()))


def test_all_counts_of_a_load_share_one_pass_over_the_keys(spark, folder):
    plan = listing_plan(zone(spark, folder), ORDER_ITEMS)
    keys = row_ops.keys_per_unit(plan.bound, ORDER_ITEMS)
    counts = row_ops.unit_counts(plan.units, keys, ORDER_ITEMS)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only once the plan has run
    try:
        shown = _plan(counts.join(row_ops.inserted_keys(keys, None, plan.units), "unit"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert shown.count("/order_item_rows.parquet") == 1
    assert sorted(counts.drop("most_copies").collect()) == sorted(plan.counts().drop("most_copies").collect())
