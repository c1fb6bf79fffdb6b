"""Upkeep of stored tables: results equal their reference SQL, and repeating a job changes nothing."""

from __future__ import annotations

import pytest

from dockyard.operators.rows import listing_units
from dockyard.plans import store as stored
from dockyard.plans.curate import zone
from tests.conftest import assert_same_rows, scale_folder


def test_strict_orders_and_reject_log_are_stored(spark):
    from dockyard.plans import loads

    folder = scale_folder("odd")
    assert_same_rows(stored.load_orders_strict(spark, folder), folder, loads.LOAD_ORDERS_STRICT_SQL)
    assert_same_rows(stored.reject_log(spark, folder), folder, loads.REJECT_LOG_SQL, columns_json=("record",))
