"""Forecasts and suggestions against later sales and plain Python; deliveries compared both ways.

Purchases and products in the small cases are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from dockyard.plans import deliveries, loads
from dockyard.specs import PRODUCTS


def test_differences_name_the_columns_and_turn_round(spark):
    schema = "product_id string, department_id string, department string, product_name string"
    first = spark.createDataFrame([("1", "4", "produce", "Kale"), ("2", None, None, "Figs"), ("3", "4", "produce", "Leek"), ("a", "1", "x", "y")], schema)
    second = spark.createDataFrame([("1", "4", "Produce", None), ("2", None, None, "Figs"), ("A", "1", "x", "y")], schema)
    rows = lambda one, other: {(row.record_key, row.status, tuple(row.differing_columns)) for row in deliveries.differences(one, other, PRODUCTS).collect()}
    assert rows(first, second) == {
        ("1", "different", ("department", "product_name")), ("3", "only_first", ()), ("a", "only_first", ()), ("A", "only_second", ())}
    turned = {"only_first": "only_second", "only_second": "only_first", "different": "different"}
    assert rows(second, first) == {(key, turned[status], columns) for key, status, columns in rows(first, second)}


def test_deliveries_account_for_every_record(spark, folder):
    """Records of the first delivery are equal, different or missing from the second."""
    found = deliveries.reconcile_deliveries(spark, folder).filter("dataset = 'products'")
    assert found.count() == found.select("record_key").distinct().count()
    missing = found.filter("status = 'only_second'").join(loads.products_table(spark, folder), F.col("record_key") == F.col("product_id"), "left_semi")
    assert missing.count() == 0
