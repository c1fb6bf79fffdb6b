"""Load jobs computed as DataFrames: curated tables, rejects, counts, change feed.

These compute what loading the accepted files produces, without writing.
:mod:`dockyard.plans.store` runs the same loads against stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators import rows as row_ops
from dockyard.operators.upsert import upsert
from dockyard.plans.curate import (
    CURATED_ORDERS_SQL,
    CURATED_PRODUCTS_SQL,
    CURATED_ORDER_ITEMS_SQL,
    GATE_SQL,
    bound_sql,
    curated_sql,
    gated,
    listing_plan,
    sql_key_rejected,
    sql_typed,
    with_sql,
    zone,
)
from dockyard.specs import ALL_SPECS, ORDER_ITEMS, ORDERS, PRODUCTS

# Default moment of the point-in-time orders view.
DEFAULT_AS_OF = "2025-05-15 00:00:00"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def products_table(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Curated products from the accepted product CSV files, with all columns or only those named."""
    return listing_plan(zone(spark, folder), PRODUCTS, formats=("csv",)).table(*columns)


def products_any_format_table(spark: SparkSession, folder: str) -> DataFrame:
    """Curated products from accepted product files of either format."""
    return listing_plan(zone(spark, folder), PRODUCTS).table()


def orders_table(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Curated orders from the accepted order files, with all columns or only those named."""
    return listing_plan(zone(spark, folder), ORDERS).table(*columns)


def order_items_table(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Curated order items from the accepted order-item files, with all columns or only those named."""
    return listing_plan(zone(spark, folder), ORDER_ITEMS).table(*columns)


def orders_strict_table(spark: SparkSession, folder: str) -> DataFrame:
    """Curated orders under the strict policy: null and '' keys rejected first."""
    spec = ORDERS.with_policy(dedup_first=False, reject_empty=True)
    return listing_plan(zone(spark, folder), spec).table()


def orders_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The orders table as it stood after loading only files landed by ``as_of``."""
    return listing_plan(zone(spark, folder), ORDERS, as_of=as_of).table()


def key_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of accepted files with its key and key-rule verdict."""
    z = zone(spark, folder)
    g = gated(z)
    return _union([row_ops.key_split(listing_plan(z, s, g).bound, s) for s in ALL_SPECS])


def dedup_survivors(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted file and key, the row in-batch dedup keeps and its copies."""
    z = zone(spark, folder)
    g = gated(z)
    frames = []
    for s in ALL_SPECS:
        surv = listing_plan(z, s, g).survivors
        if not s.dedup_first:
            surv = surv.filter(~F.col("rejected"))
        frames.append(surv.select(
            F.lit(s.name).alias("dataset"), "file_id", "record_key", "sheet_index", "row_no", "copies"
        ))
    return _union(frames)


def typed_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell row of accepted order files, typed, before deduplication."""
    plan = listing_plan(zone(spark, folder), ORDERS)
    return row_ops.typed(plan.bound, ORDERS, keep=("file_id", "sheet_index", "row_no"))


def typed_order_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell row of accepted order-item files, typed, before deduplication."""
    plan = listing_plan(zone(spark, folder), ORDER_ITEMS)
    return row_ops.typed(plan.bound, ORDER_ITEMS, keep=("file_id", "sheet_index", "row_no"))


def reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every row the three loads reject, with its file, reason and JSON record."""
    z = zone(spark, folder)
    g = gated(z)
    return _union([
        listing_plan(z, s, g, s.load_formats).rejects().select(
            "dataset", "file_id", "sheet_index", "row_no", "rejection_reason", "record"
        )
        for s in ALL_SPECS
    ])


def load_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded file: rows read, rejected, dropped as duplicates, loaded, inserted, updated."""
    z = zone(spark, folder)
    g = gated(z)
    frames = []
    for s in ALL_SPECS:
        plan = listing_plan(z, s, g, s.load_formats)
        inserted = plan.actions().groupBy("unit").agg(
            F.count(F.when(F.col("action") == "insert", F.lit(1))).alias("keys_inserted")
        )
        counts = plan.counts().join(inserted, "unit", "left").select(
            "file_id", F.lit(s.name).alias("dataset"), "rows_read", "rows_rejected",
            "duplicates_dropped", "rows_loaded",
            F.coalesce(F.col("keys_inserted"), F.lit(0)).cast("bigint").alias("keys_inserted"),
        )
        frames.append(counts.withColumn("keys_updated", F.col("rows_loaded") - F.col("keys_inserted")))
    return _union(frames)


def merge_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed: per loaded file, the keys it inserted and updated."""
    z = zone(spark, folder)
    g = gated(z)
    return _union([
        listing_plan(z, s, g, s.load_formats).actions().select(
            "file_id", F.lit(s.name).alias("dataset"), "record_key", "action"
        )
        for s in ALL_SPECS
    ])


def partition_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts that moved an order or order item to another date partition."""
    z = zone(spark, folder)
    g = gated(z)
    return _union([
        row_ops.partition_moves(listing_plan(z, s, g).loaded, s) for s in (ORDERS, ORDER_ITEMS)
    ])


def upsert_two_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of two overlapping stand-in batches cut from the curated orders table.

    Batch 1 (numeric keys with k % 10 < 7) becomes the target; batch 2
    (k % 10 >= 5, amount plus one) is upserted into it by order_id.
    """
    t = orders_table(spark, folder).filter(F.col("order_id").rlike("^[0-9]+$"))
    last_digit = F.substring("order_id", -1, 1).try_cast("int")  # k % 10 for a digit string
    batch1 = t.filter(last_digit < 7)
    batch2 = t.filter(last_digit >= 5).withColumn("total_amount", F.col("total_amount") + F.lit(1.0))
    return upsert(batch1, batch2, "order_id")


# Reference SQL (DuckDB) for the tests.

def _table_sql(curated_cte: str, spec, name: str | None = None) -> str:
    name = name or spec.name
    return with_sql(GATE_SQL, curated_cte, select=f"SELECT {', '.join(spec.columns)} FROM curated_{name}")


LOAD_PRODUCTS_SQL = _table_sql(CURATED_PRODUCTS_SQL, PRODUCTS)
LOAD_ORDERS_SQL = _table_sql(CURATED_ORDERS_SQL, ORDERS)
LOAD_ORDER_ITEMS_SQL = _table_sql(CURATED_ORDER_ITEMS_SQL, ORDER_ITEMS)
LOAD_PRODUCTS_ANY_FORMAT_SQL = _table_sql(curated_sql(PRODUCTS, name="products_any"), PRODUCTS, "products_any")
LOAD_ORDERS_STRICT_SQL = _table_sql(
    curated_sql(ORDERS.with_policy(dedup_first=False, reject_empty=True), name="orders_strict"),
    ORDERS, "orders_strict",
)
ORDERS_AS_OF_SQL = _table_sql(curated_sql(ORDERS, as_of=DEFAULT_AS_OF, name="orders_as_of"), ORDERS, "orders_as_of")

KEY_SPLIT_SQL = with_sql(
    GATE_SQL, *[bound_sql(s) for s in ALL_SPECS],
    select="\nUNION ALL\n".join(
        f"SELECT '{s.name}' AS dataset, file_id, sheet_index, row_no, {s.key} AS record_key, "
        f"{sql_key_rejected(s, s.key)} AS rejected FROM bound_{s.name}"
        for s in ALL_SPECS
    ),
)

DEDUP_SURVIVORS_SQL = with_sql(
    GATE_SQL, *[bound_sql(s) for s in ALL_SPECS],
    select="\nUNION ALL\n".join(
        f"""SELECT '{s.name}' AS dataset, file_id, {s.key} AS record_key,
       arg_max(sheet_index, (sheet_index, row_no)) AS sheet_index,
       arg_max(row_no, (sheet_index, row_no)) AS row_no, count(*) AS copies
FROM bound_{s.name} {'WHERE NOT ' + sql_key_rejected(s, s.key) if not s.dedup_first else ''}
GROUP BY file_id, {s.key}"""
        for s in ALL_SPECS
    ),
)


def _typed_rows_sql(spec) -> str:
    cols = ", ".join(f"{sql_typed(c, spec.stored_types[c])} AS {c}" for c in spec.columns)
    return with_sql(GATE_SQL, bound_sql(spec), select=f"SELECT file_id, sheet_index, row_no, {cols} FROM bound_{spec.name}")


TYPED_ORDER_ROWS_SQL = _typed_rows_sql(ORDERS)
TYPED_ORDER_ITEM_ROWS_SQL = _typed_rows_sql(ORDER_ITEMS)

UPSERT_TWO_BATCHES_SQL = with_sql(GATE_SQL, CURATED_ORDERS_SQL, select="""
SELECT order_num, order_id, user_id, order_timestamp,
       CASE WHEN CAST(right(order_id, 1) AS INTEGER) >= 5 THEN total_amount + 1 ELSE total_amount END AS total_amount,
       date
FROM curated_orders WHERE regexp_full_match(order_id, '[0-9]+')""")


def counts_sql(spec) -> str:
    """Per-file load counts of one dataset (a SELECT over gate and bound_<dataset>)."""
    rej = sql_key_rejected(spec, "record_key")
    rejected = f"count(*) FILTER (WHERE {rej})" if spec.dedup_first else f"coalesce(sum(copies) FILTER (WHERE {rej}), 0)"
    return f"""
SELECT u.file_id, '{spec.name}' AS dataset,
  coalesce(c.rows_read, 0) AS rows_read, coalesce(c.rows_rejected, 0) AS rows_rejected,
  coalesce(c.rows_read, 0) - coalesce(c.rows_rejected, 0) - coalesce(c.rows_loaded, 0) AS duplicates_dropped,
  coalesce(c.rows_loaded, 0) AS rows_loaded,
  coalesce(i.keys_inserted, 0) AS keys_inserted,
  coalesce(c.rows_loaded, 0) - coalesce(i.keys_inserted, 0) AS keys_updated
FROM (SELECT file_id FROM gate WHERE verdict = 'valid' AND dataset = '{spec.name}') u
LEFT JOIN (
  SELECT file_id, sum(copies) AS rows_read, {rejected} AS rows_rejected,
         count(*) FILTER (WHERE NOT {rej}) AS rows_loaded
  FROM (SELECT file_id, {spec.key} AS record_key, count(*) AS copies FROM bound_{spec.name} GROUP BY ALL)
  GROUP BY file_id
) c USING (file_id)
LEFT JOIN (
  SELECT file_id, count(*) AS keys_inserted FROM (
    SELECT file_id, row_number() OVER (PARTITION BY record_key ORDER BY landed_at, file_id) AS k
    FROM (SELECT DISTINCT file_id, landed_at, {spec.key} AS record_key FROM bound_{spec.name}
          WHERE NOT {sql_key_rejected(spec, spec.key)})
  ) WHERE k = 1 GROUP BY file_id
) i USING (file_id)"""


LOAD_COUNTS_PER_FILE_SQL = with_sql(
    GATE_SQL, *[bound_sql(s, s.load_formats) for s in ALL_SPECS],
    select="\nUNION ALL\n".join(counts_sql(s) for s in ALL_SPECS),
)


def _survivors_sql(spec) -> str:
    return f"""
SELECT * FROM (
  SELECT *, {spec.key} AS record_key,
         row_number() OVER (PARTITION BY file_id, {spec.key} ORDER BY sheet_index DESC, row_no DESC) AS pick
  FROM bound_{spec.name}) WHERE pick = 1 AND NOT {sql_key_rejected(spec, spec.key)}"""


MERGE_ACTIONS_SQL = with_sql(
    GATE_SQL, *[bound_sql(s, s.load_formats) for s in ALL_SPECS],
    select="\nUNION ALL\n".join(
        f"""SELECT file_id, '{s.name}' AS dataset, record_key,
  CASE WHEN row_number() OVER (PARTITION BY record_key ORDER BY landed_at, file_id) = 1
       THEN 'insert' ELSE 'update' END AS action
FROM ({_survivors_sql(s)})"""
        for s in ALL_SPECS
    ),
)

PARTITION_MOVES_SQL = with_sql(
    GATE_SQL, *[bound_sql(s) for s in (ORDERS, ORDER_ITEMS)],
    select="\nUNION ALL\n".join(
        f"""SELECT '{s.name}' AS dataset, record_key, file_id, old_date, new_date FROM (
  SELECT record_key, file_id, new_date,
         lag(new_date) OVER w AS old_date, lag(1) OVER w AS had
  FROM (SELECT record_key, file_id, landed_at, {sql_typed('date', 'date')} AS new_date FROM ({_survivors_sql(s)}))
  WINDOW w AS (PARTITION BY record_key ORDER BY landed_at, file_id))
WHERE had = 1 AND old_date IS DISTINCT FROM new_date"""
        for s in (ORDERS, ORDER_ITEMS)
    ),
)


def _record_sql(spec) -> str:
    """JSON object text of a rejected row in read types, null fields left out."""
    parts = ", ".join(
        f"CASE WHEN ({sql_typed(c, spec.read_types[c])}) IS NOT NULL "
        f"THEN '\"{c}\":' || to_json({sql_typed(c, spec.read_types[c])}) END"
        for c in spec.columns
    )
    reason = f"'\"rejection_reason\":\"{spec.rejection_reason}\"'"
    return f"'{{' || array_to_string(list_filter([{parts}, {reason}], lambda x: x IS NOT NULL), ',') || '}}'"


def _rejects_sql(spec) -> str:
    if spec.dedup_first:
        src = f"""(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY sheet_index DESC, row_no DESC) AS pick
  FROM bound_{spec.name} WHERE {spec.key} IS NULL) WHERE pick = 1)"""
    else:
        src = f"(SELECT * FROM bound_{spec.name} WHERE {sql_key_rejected(spec, spec.key)})"
    return (f"SELECT '{spec.name}' AS dataset, file_id, sheet_index, row_no, "
            f"'{spec.rejection_reason}' AS rejection_reason, {_record_sql(spec)} AS record FROM {src}")


REJECT_LOG_SQL = with_sql(
    GATE_SQL, *[bound_sql(s, s.load_formats) for s in ALL_SPECS],
    select="\nUNION ALL\n".join(_rejects_sql(s) for s in ALL_SPECS),
)
