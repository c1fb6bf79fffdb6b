"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters, samples.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, lgK=16: about
0.4% standard error, 64 KiB per group), which merge map-side.  Groups whose
estimate is small are recounted exactly -- their distinct values are few by
definition -- so small groups are exact and large groups cost a fixed-size
sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators.joins import join_manifest
from dockyard.operators.rows import listing_units
from dockyard.plans.curate import gated, zone
from dockyard.plans.loads import order_items_table, orders_table
from dockyard.session import stored_once
from dockyard.specs import ALL_SPECS

SKETCH_LG_K = 16
# Groups estimated at or below this many distinct values are counted exactly.
EXACT_BELOW = 1500
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def distinct_estimate(df: DataFrame, group_col: str, value_col: str, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per group: ``estimate`` of distinct non-null values (exact for small groups)."""
    sketch = df.groupBy(group_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value_col), SKETCH_LG_K)).cast("double").alias("_hll")
    )
    small = sketch.filter(F.col("_hll") <= exact_below).select(group_col)
    exact = join_manifest(df.select(group_col, value_col), small, group_col, "left_semi").groupBy(group_col).agg(
        F.count_distinct(value_col).cast("double").alias("_exact")
    )
    return sketch.join(exact, group_col, "left").select(
        group_col, F.coalesce(F.col("_exact"), F.col("_hll")).alias("estimate")
    )


def approx_daily_customers_of(items: DataFrame) -> DataFrame:
    lines = items.filter(F.col("date").isNotNull()).select("date", "user_id")
    return distinct_estimate(lines, "date", "user_id").withColumnRenamed("estimate", "customers_estimate")


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per order date of the stored order lines."""
    return approx_daily_customers_of(order_items_table(spark, folder))


def approx_amount_quantiles_of(orders: DataFrame, quantiles=QUANTILES) -> DataFrame:
    priced = orders.filter(F.col("date").isNotNull() & F.col("total_amount").isNotNull())
    month = F.trunc(F.col("date"), "month")
    agg = priced.groupBy(month.alias("month")).agg(
        F.percentile_approx("total_amount", list(quantiles), QUANTILE_ACCURACY).alias("_values"),
        F.count(F.lit(1)).alias("orders"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("_values").alias("v"))
    return agg.select("month", "orders", F.explode(pairs).alias("_p")).select(
        "month", F.col("_p.q").alias("quantile"), F.col("_p.v").alias("amount"), "orders"
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly order-amount percentiles (0.5, 0.9, 0.99) with bounded rank error."""
    return approx_amount_quantiles_of(orders_table(spark, folder))


def heavy_products_of(items: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products on at least ``share`` of all lines with a product, with their line counts.

    Counted once, with a map-side-combined aggregation; only per-product totals
    (one row per product) are shuffled and kept.
    """
    per_product = stored_once(items.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines")), "product-lines")
    # N is one number; it is computed first and applied as a literal.
    n = per_product.agg(F.sum("_lines")).first()[0] or 0
    return per_product.filter(F.col("_lines") >= F.lit(share * n)).select(
        "product_id", F.col("_lines").cast("double").alias("lines_estimate"),
        (F.col("_lines") / F.lit(float(max(n, 1)))).alias("share_estimate"),
    )


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products making up at least one percent of all order lines."""
    return heavy_products_of(order_items_table(spark, folder, "product_id"))


def sample_of(df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    seeded hash of its key -- the same rows whatever the partitioning."""
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.filter(unit < F.lit(fraction))


def sample_orders(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION,
                  seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible random sample of the stored orders."""
    return sample_of(orders_table(spark, folder), "order_id", fraction, seed)


def approx_distinct_keys_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted file: its data rows and an estimate of its distinct keys."""
    z = zone(spark, folder)
    g = gated(z)
    frames = []
    for s in ALL_SPECS:
        units = listing_units(g, s).select("file_id")
        rows = join_manifest(z.rows(s), units, "file_id", "left_semi").select("file_id", F.col(s.key).alias("_key"))
        counts = units.join(rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")), "file_id", "left")
        est = distinct_estimate(rows, "file_id", "_key")
        frames.append(counts.join(est, "file_id", "left").select(
            "file_id", F.lit(s.name).alias("dataset"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col("estimate"), F.lit(0.0)).alias("keys_estimate"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
