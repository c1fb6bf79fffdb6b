"""Quality of the learned jobs, measured on held-out rows, and the estimates'
error bounds, measured against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockyard.plans import estimates, loads


def test_distinct_estimates_within_bounds(spark, folder):
    est = estimates.approx_daily_customers(spark, folder)
    items = loads.order_items_table(spark, folder).filter(F.col("date").isNotNull())
    exact = items.groupBy("date").agg(F.count_distinct("user_id").alias("exact"))
    joined = est.join(exact, "date")
    assert joined.count() == exact.count()
    err = F.abs(F.col("customers_estimate") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1))
    assert joined.filter(err > 0.05).count() == 0
    assert joined.filter((F.col("exact") <= 1000) & (F.col("customers_estimate") != F.col("exact"))).count() == 0


def test_quantiles_within_rank_error(spark, folder):
    orders = loads.orders_table(spark, folder).filter(F.col("date").isNotNull() & F.col("total_amount").isNotNull())
    rows = estimates.approx_amount_quantiles(spark, folder).collect()
    amounts = orders.select(F.trunc("date", "month").alias("month"), "total_amount").collect()
    by_month = {}
    for r in amounts:
        by_month.setdefault(r.month, []).append(r.total_amount)
    for r in rows:
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.orders == n
        import math
        target = math.ceil(r.quantile * n)
        lo = sum(1 for v in values if v < r.amount) + 1
        hi = sum(1 for v in values if v <= r.amount)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_products_exact_enough(spark, folder):
    items = loads.order_items_table(spark, folder).filter(F.col("product_id").isNotNull())
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines_estimate for r in estimates.approx_heavy_products(spark, folder).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(exact[p] - c) <= 0.001 * n for p, c in got.items())


@pytest.mark.parametrize("seed", [1, 7])
def test_sample_is_reproducible_and_sized(spark, folder, seed):
    a = estimates.sample_orders(spark, folder, seed=seed)
    b = estimates.sample_of(loads.orders_table(spark, folder).repartition(3), "order_id", 0.01, seed)
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    n = loads.orders_table(spark, folder).count()
    import math
    assert abs(a.count() - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
