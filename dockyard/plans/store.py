"""Loads that write: rejects, curated tables (create, then merge), counts.

A load applies *units* (files, or events naming files) in their order.  All
units of one commit are processed together: per-unit rejection and
deduplication, then the last valid row per key across the commit, merged into
the stored table in one rewrite of the touched partitions.  Because every
upsert replaces whole rows, this gives the same table as merging the units
one at a time; ``commit_every`` bounds how many units share a commit.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.operators import rows as row_ops
from dockyard.plans.curate import (
    CURATED_ORDER_ITEMS_SQL,
    CURATED_ORDERS_SQL,
    CURATED_PRODUCTS_SQL,
    GATE_SQL,
    LoadPlan,
    with_sql,
)
from dockyard.sinks.tables import TableStore
from dockyard.sources.landing import LandingZone
from dockyard.specs import DatasetSpec

COUNT_COLUMNS = ("unit", "file_id", "rows_read", "rows_rejected", "duplicates_dropped",
                 "rows_loaded", "keys_inserted", "keys_updated")
_COUNTS = "unit string, " + ", ".join(f"{name} bigint" for name in COUNT_COLUMNS[1:])


class FailedUnits(Exception):
    """A load stopped because of single units; ``errors`` has a message for each."""

    def __init__(self, errors: dict[str, str]):
        super().__init__("; ".join(f"{unit}: {error}" for unit, error in errors.items()))
        self.errors = errors


def _commit(store: TableStore, zone: LandingZone, spec: DatasetSpec, units: DataFrame,
            before_merge: Callable[[DataFrame], None] | None = None, rejects_stored: bool = False) -> DataFrame:
    """Load one commit's units; returns per-unit counts (checkpointed).

    ``before_merge`` is called with the units once their rejects are stored; it
    may raise :class:`FailedUnits`.  With ``rejects_stored`` an earlier attempt
    has stored them already.
    """
    from dockyard.session import checkpoint_root, stored_once

    checkpoint_root(store.spark)  # the counts below are checkpointed
    units = row_ops.sequence_units(units).checkpoint(eager=True)
    # The range of the units' files lets scans skip most other files' rows; loading one file of many reads little more than it.
    least, most = units.agg(F.min("file_id"), F.max("file_id")).first()
    rows = zone.rows(spec).filter(F.col("file_id").between(F.lit(least), F.lit(most)))
    plan = LoadPlan(spec, units, row_ops.bind_rows(rows, units, spec))
    if not rejects_stored:
        doubtful = row_ops.bind_rows(row_ops.maybe_rejected(rows, spec), units, spec)
        store.write_rejects(row_ops.rejected_rows(doubtful, row_ops.last_rejected(doubtful, spec), spec), spec)
    if before_merge is not None:
        before_merge(units)
    # Counting needs only keys, so just these are brought together for it.  Whole rows are, once, for the merge.
    keys = row_ops.keys_per_unit(plan.bound, spec)
    existing = store.read(spec).select(F.col(spec.key).alias("record_key")) if store.exists(spec) else None
    inserted = row_ops.inserted_keys(keys, existing, units)
    counts = row_ops.unit_counts(units, keys, spec).join(inserted, "unit", "left").withColumn(
        "keys_inserted", F.coalesce(F.col("keys_inserted"), F.lit(0)).cast("bigint")
    ).withColumn("keys_updated", F.col("rows_loaded") - F.col("keys_inserted")).select(*COUNT_COLUMNS, "most_copies")
    # The counts compare with the table as it was; fix them before it changes.
    counts = counts.checkpoint(eager=True)
    most_copies = counts.agg(F.sum("most_copies")).first()[0] or 0  # no key has more rows in all units
    latest = plan.table(few_copies=most_copies <= row_ops.FEW_COPIES)
    # A merge into a table reads its source more than once (touched dates, kept rows, rewrite); creating one does not.
    store.merge(stored_once(latest, "latest-rows") if store.exists(spec) else latest, spec)
    return counts.drop("most_copies")


def create_then_merge(store: TableStore, zone: LandingZone, spec: DatasetSpec, units: DataFrame) -> DataFrame:
    """Create ``spec``'s table from the first unit, then merge all others in one commit; per-unit counts."""
    first = units.orderBy("unit_order").select("unit", "file_id").first()
    if first is None or store.exists(spec):
        return _commit(store, zone, spec, units)
    is_first = (F.col("unit") == first["unit"]) & (F.col("file_id") == first["file_id"])
    return _commit(store, zone, spec, units.filter(is_first)).unionByName(_commit(store, zone, spec, units.filter(~is_first)))


def load(store: TableStore, zone: LandingZone, spec: DatasetSpec, units: DataFrame, commit_every: int | None = None) -> DataFrame:
    """Apply ``units`` to ``spec``'s stored table; per-unit counts.

    With ``commit_every`` the units are committed in groups of that many, in
    unit order (the unit list -- one row per file or event -- is read on the
    driver to cut the groups).  The stored table, rejects and counts do not
    depend on the grouping.
    """
    if commit_every is None:
        return _commit(store, zone, spec, units)
    order = _in_order(units)
    chunks = [order[i : i + commit_every] for i in range(0, len(order), commit_every)] or [[]]
    return reduce(DataFrame.unionByName, [_commit(store, zone, spec, units.filter(F.col("unit").isin(chunk))) for chunk in chunks])


def _in_order(units: DataFrame) -> list[str]:
    return [row["unit"] for row in units.select("unit", "unit_order").orderBy("unit_order").collect()]


def load_isolated(store: TableStore, zone: LandingZone, spec: DatasetSpec, units: DataFrame,
                  before_merge: Callable[[DataFrame], None] | None = None, most_failures: int = 20) -> DataFrame:
    """Like :func:`load`, but a unit that fails does not keep the others from loading.

    Returns the counts with ``error``: null for loaded units; failed ones have
    no counts.  All units are tried in one commit.  If it fails, the units that
    the error names are left out; if it names none, each half is tried on its
    own, in order, until the failing units stand alone.  Nothing of a failed
    commit is in the table, and rejects are stored once however often a file is
    tried.  After ``most_failures`` failed units the last error is raised, as
    the fault is then hardly theirs.
    """
    failed: dict[str, str] = {}
    loaded: list[DataFrame] = []

    def attempt(part: DataFrame, order: list[str] | None, rejects_stored: bool = False) -> None:
        try:
            loaded.append(_commit(store, zone, spec, part, before_merge, rejects_stored))
            return
        except FailedUnits as error:
            failed.update(error.errors)
            rest = [part.filter(~F.col("unit").isin(list(error.errors)))]
            last, order, rejects_stored = error, None, True
        except Exception as error:  # whatever stops a load is recorded for the file that causes it
            order = _in_order(part) if order is None else order
            if not order:
                raise
            if len(order) == 1:
                failed[order[0]] = f"{type(error).__name__}: {error}"
            half = len(order) // 2
            halves = [order[:half], order[half:]] if half else []
            rest, last = [part.filter(F.col("unit").isin(units_of_half)) for units_of_half in halves], error
        if len(failed) > most_failures:
            raise last
        for smaller in rest:
            attempt(smaller, None, rejects_stored)

    attempt(units, None)
    counts = reduce(DataFrame.unionByName, loaded or [store.spark.createDataFrame([], _COUNTS)]).withColumn("error", F.lit(None).cast("string"))
    if not failed:
        return counts
    errors = store.spark.createDataFrame(list(failed.items()), "unit string, error string")
    return counts.unionByName(units.join(F.broadcast(errors), "unit").select("unit", "file_id", "error"), allowMissingColumns=True)


# Jobs over a landing zone that write into a fresh curated zone.

def _fresh_store(spark, name: str) -> TableStore:
    from dockyard.session import new_work_folder

    return TableStore(spark, new_work_folder(spark, name))


def _listing(spark, folder: str, spec: DatasetSpec):
    from dockyard.plans.curate import gated, zone

    z = zone(spark, folder)
    return z, row_ops.loadable_units(gated(z), spec)


def load_products(spark, folder: str) -> DataFrame:
    """Load the accepted product CSV files into a stored products table; returns the table."""
    from dockyard.specs import PRODUCTS

    store = _fresh_store(spark, "products")
    z, units = _listing(spark, folder, PRODUCTS)
    create_then_merge(store, z, PRODUCTS, units)
    return store.read(PRODUCTS)


def load_orders(spark, folder: str) -> DataFrame:
    """Load the accepted order files into a stored, date-partitioned orders table."""
    from dockyard.specs import ORDERS

    store = _fresh_store(spark, "orders")
    z, units = _listing(spark, folder, ORDERS)
    create_then_merge(store, z, ORDERS, units)
    return store.read(ORDERS)


def load_order_items(spark, folder: str) -> DataFrame:
    """Load the accepted order-item files into a stored, date-partitioned table."""
    from dockyard.specs import ORDER_ITEMS

    store = _fresh_store(spark, "order-items")
    z, units = _listing(spark, folder, ORDER_ITEMS)
    create_then_merge(store, z, ORDER_ITEMS, units)
    return store.read(ORDER_ITEMS)


def load_orders_strict(spark, folder: str) -> DataFrame:
    """Load the accepted order files, rejecting null and empty keys before deduplication."""
    from dockyard.specs import ORDERS

    spec = ORDERS.with_policy(dedup_first=False, reject_empty=True)
    store = _fresh_store(spark, "orders-strict")
    z, units = _listing(spark, folder, spec)
    create_then_merge(store, z, spec, units)
    return store.read(spec)


def reject_log(spark, folder: str) -> DataFrame:
    """Every row the three loads reject, also written as JSON lines, with its position, reason and JSON record."""
    from dockyard.plans.loads import reject_log as rejected
    from dockyard.session import checkpoint_root
    from dockyard.specs import ALL_SPECS

    checkpoint_root(spark)
    store = _fresh_store(spark, "reject-log")
    rejects = rejected(spark, folder).checkpoint(eager=True)
    for spec in ALL_SPECS:
        store.write_rejects(rejects.filter(F.col("dataset") == spec.name), spec)
    return rejects


def replay_orders_load(spark, folder: str) -> DataFrame:
    """Load all accepted order files, then load them all again on top; the table must not change."""
    from dockyard.specs import ORDERS

    store = _fresh_store(spark, "orders-replay")
    z, units = _listing(spark, folder, ORDERS)
    load(store, z, ORDERS, units)
    load(store, z, ORDERS, units)
    return store.read(ORDERS)


def _load_all_stored(spark, folder: str, name: str, specs=None):
    from dockyard.plans.curate import gated, zone
    from dockyard.specs import ALL_SPECS

    specs = specs or ALL_SPECS
    store = _fresh_store(spark, name)
    z = zone(spark, folder)
    g = gated(z)
    for spec in specs:
        load(store, z, spec, row_ops.loadable_units(g, spec))
    store.register(specs)
    return store


def post_load_counts(spark, folder: str) -> DataFrame:
    """Row count of each curated table after loading all accepted files, counted by name in SQL."""
    from dockyard.specs import ALL_SPECS

    store = _load_all_stored(spark, folder, "post-load")
    return store.record_counts(ALL_SPECS)


def catalog_partitions(spark, folder: str) -> DataFrame:
    """Rows per date partition of the registered orders and order-items tables."""
    from dockyard.specs import ORDER_ITEMS, ORDERS

    store = _load_all_stored(spark, folder, "catalog", (ORDERS, ORDER_ITEMS))
    frames = [
        spark.table(f"{store.database}.{s.name}").groupBy("date").agg(F.count(F.lit(1)).alias("record_count"))
        .select(F.lit(s.name).alias("table_name"), "date", "record_count")
        for s in (ORDERS, ORDER_ITEMS)
    ]
    return frames[0].unionByName(frames[1])


# Reference SQL (DuckDB) for the tests.

POST_LOAD_COUNTS_SQL = with_sql(GATE_SQL, CURATED_PRODUCTS_SQL, CURATED_ORDERS_SQL, CURATED_ORDER_ITEMS_SQL, select="""
SELECT 'products' AS table_name, count(*) AS record_count FROM curated_products
UNION ALL SELECT 'orders', count(*) FROM curated_orders
UNION ALL SELECT 'order_items', count(*) FROM curated_order_items""")

CATALOG_PARTITIONS_SQL = with_sql(GATE_SQL, CURATED_ORDERS_SQL, CURATED_ORDER_ITEMS_SQL, select="""
SELECT 'orders' AS table_name, date, count(*) AS record_count FROM curated_orders GROUP BY date
UNION ALL SELECT 'order_items', date, count(*) FROM curated_order_items GROUP BY date""")


def compact_partitions(spark, folder: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Load the order items, then rewrite the table into few large files per date partition."""
    from dockyard.specs import ORDER_ITEMS

    store = _fresh_store(spark, "compact")
    z, units = _listing(spark, folder, ORDER_ITEMS)
    load(store, z, ORDER_ITEMS, units)
    store.compact(ORDER_ITEMS, target_bytes)
    return store.read(ORDER_ITEMS)
