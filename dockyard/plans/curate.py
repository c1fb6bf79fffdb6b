"""Shared building blocks of the jobs: the gate over a landing zone, and the
curated tables that loading its accepted files produces.

The curated tables here are computed declaratively (one aggregation by key);
:mod:`dockyard.sinks.tables` stores the same result incrementally with
upserts.  Both give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators import gate as gate_ops
from dockyard.operators import rows as row_ops
from dockyard.sources.landing import LandingZone
from dockyard.specs import ORDER_ITEMS, ORDERS, PRODUCTS, DatasetSpec


def zone(spark: SparkSession, folder) -> LandingZone:
    """The landing zone in ``folder``; an already opened zone (such as a
    :class:`dockyard.sources.files.ScannedZone`) is used as it is."""
    if hasattr(folder, "landed_files"):
        return folder
    return LandingZone(spark, folder)


def gated(z: LandingZone) -> DataFrame:
    """The gate's decision for every landed file."""
    return gate_ops.gate(z.landed_files(), z.file_sheets())


@dataclass
class LoadPlan:
    """The lazy DataFrames of loading a set of units into one dataset's table."""

    spec: DatasetSpec
    units: DataFrame
    bound: DataFrame

    @property
    def survivors(self) -> DataFrame:
        return row_ops.survivors(self.bound, self.spec, self.units)

    @property
    def loaded(self) -> DataFrame:
        return row_ops.loaded_rows(self.survivors)

    def latest(self) -> DataFrame:
        """Final rows in read form, with source_file_id and source_order."""
        return row_ops.latest_per_key(row_ops.valid_rows(self.bound, self.spec), self.spec)

    def table(self, *columns: str, few_copies: bool = False) -> DataFrame:
        """The curated table: one typed row per key, with all columns or only those named."""
        return row_ops.latest_typed(row_ops.valid_rows(self.bound, self.spec), self.spec, columns, few_copies)

    def few_copies(self) -> bool:
        """Whether no key has very many rows; counts the keys, which are little beside the rows."""
        keys = row_ops.valid_rows(self.bound, self.spec).groupBy("record_key").count()
        return (keys.agg(F.max("count")).first()[0] or 0) <= row_ops.FEW_COPIES

    def rejects(self) -> DataFrame:
        return row_ops.rejected_rows(self.bound, self.survivors, self.spec)

    def counts(self) -> DataFrame:
        return row_ops.unit_counts(self.units, self.survivors, self.spec)

    def actions(self, existing_keys: DataFrame | None = None) -> DataFrame:
        return row_ops.merge_actions(self.loaded, existing_keys)


def listing_plan(z: LandingZone, spec: DatasetSpec, gate_df: DataFrame | None = None,
                 formats: tuple[str, ...] | None = None, as_of=None) -> LoadPlan:
    """Load plan for all accepted files of ``spec`` in landing order.

    ``formats`` restricts the files by reader (e.g. only 'csv'); ``as_of``
    keeps only files landed by then.
    """
    g = gated(z) if gate_df is None else gate_df
    units = row_ops.listing_units(g, spec, as_of=as_of)
    if formats is not None:
        units = units.filter(F.col("format").isin(*formats))
    units = row_ops.sequence_units(units)
    return LoadPlan(spec, units, row_ops.bind_rows(z.rows(spec), units, spec))


def curated(z: LandingZone, spec: DatasetSpec, gate_df: DataFrame | None = None, columns: Sequence[str] = ()) -> DataFrame:
    """The curated table of ``spec`` after loading every accepted file, with all columns or only those named."""
    return listing_plan(z, spec, gate_df).table(*columns)


def curated_tables(z: LandingZone) -> dict[str, DataFrame]:
    """All three curated tables, sharing one gate plan."""
    g = gated(z)
    return {s.name: curated(z, s, g) for s in (PRODUCTS, ORDERS, ORDER_ITEMS)}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, used by the tests.  The intake
# tables are views named after the tables.  These fragments are WITH-clause
# bodies; the jobs' modules compose them into full statements.
# ---------------------------------------------------------------------------

def _sql_list(names) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


GATE_SQL = f"""
sheet_summary AS (
  SELECT file_id,
         any_value(header_cells) FILTER (WHERE sheet_index = 0) AS first_header,
         count(*) AS sheets
  FROM file_sheets GROUP BY file_id
),
required AS (
  SELECT * FROM (VALUES
    ('products', {_sql_list(PRODUCTS.columns)}),
    ('orders', {_sql_list(ORDERS.columns)}),
    ('order_items', {_sql_list(ORDER_ITEMS.columns)})
  ) AS t(dataset, required_names)
),
routed AS (
  SELECT l.*,
    CASE WHEN strpos(l.object_key, '/products/') > 0 THEN 'products'
         WHEN strpos(l.object_key, '/orders/') > 0 THEN 'orders'
         WHEN strpos(l.object_key, '/order-items/') > 0 THEN 'order_items' END AS dataset,
    CASE WHEN suffix(l.object_key, '.csv') THEN 'csv'
         WHEN suffix(l.object_key, '.xlsx') THEN 'xlsx' END AS format,
    s.sheets IS NOT NULL AS readable,
    CASE WHEN s.sheets IS NOT NULL THEN list_transform(s.first_header, lambda x: lower(x)) END AS columns
  FROM landed_files l LEFT JOIN sheet_summary s USING (file_id)
),
checked AS (
  SELECT r.*,
    list_filter(q.required_names, lambda n: NOT coalesce(list_contains(r.columns, n), false)) AS missing
  FROM routed r LEFT JOIN required q USING (dataset)
),
gate AS (
  SELECT *,
    CASE WHEN dataset IS NULL THEN 'unrecognized_dataset'
         WHEN format IS NULL THEN 'unsupported_format'
         WHEN NOT readable THEN 'processing_error'
         WHEN len(missing) > 0 THEN 'invalid_schema'
         ELSE 'valid' END AS verdict
  FROM checked
)"""


def sql_typed(column: str, type_name: str) -> str:
    """DuckDB expression typing ``column`` like :func:`dockyard.functions.parse_typed`."""
    if type_name == "string":
        return column
    if type_name == "int":
        return f"TRY_CAST({column} AS INTEGER)"
    if type_name == "double":
        return f"TRY_CAST({column} AS DOUBLE)"
    if type_name == "double_nan_null":
        return f"CASE WHEN isnan(TRY_CAST({column} AS DOUBLE)) THEN NULL ELSE TRY_CAST({column} AS DOUBLE) END"
    if type_name == "timestamp":
        return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN try_strptime(replace({column}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")
    if type_name == "date":
        return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(try_strptime({column}, '%Y-%m-%d') AS DATE) END")
    raise ValueError(type_name)


def sql_key_rejected(spec: DatasetSpec, key: str) -> str:
    return f"({key} IS NULL OR {key} = '')" if spec.reject_empty else f"({key} IS NULL)"


def bound_sql(spec: DatasetSpec, formats=None, as_of: str | None = None, name: str | None = None) -> str:
    """WITH-clause body ``bound_<name>``: rows of accepted files, CSV '' as null."""
    name = name or spec.name
    cond = f"g.verdict = 'valid' AND g.dataset = '{spec.name}'"
    if formats:
        cond += " AND g.format IN (" + ", ".join(f"'{f}'" for f in formats) + ")"
    if as_of:
        cond += f" AND g.landed_at <= TIMESTAMPTZ '{as_of}+00'"
    cols = ",\n    ".join(
        f"CASE WHEN g.format = 'csv' THEN nullif(r.{c}, '') ELSE r.{c} END AS {c}" for c in spec.columns
    )
    return f"""
bound_{name} AS (
  SELECT r.file_id, g.landed_at, r.sheet_index, r.row_no,
    {cols}
  FROM {spec.rows_table} r JOIN gate g ON r.file_id = g.file_id AND {cond}
)"""


def curated_sql(spec: DatasetSpec, formats=None, as_of: str | None = None, name: str | None = None) -> str:
    """WITH-clause bodies ending in ``curated_<name>``: last valid row per key, typed."""
    name = name or spec.name
    typed_cols = ",\n    ".join(f"{sql_typed(c, spec.stored_types[c])} AS {c}" for c in spec.columns)
    return bound_sql(spec, formats, as_of, name) + f""",
latest_{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {spec.key}
      ORDER BY landed_at DESC, file_id DESC, sheet_index DESC, row_no DESC) AS rn
    FROM bound_{name} WHERE NOT {sql_key_rejected(spec, spec.key)}
  ) WHERE rn = 1
),
curated_{name} AS (
  SELECT {typed_cols}, file_id AS source_file_id, landed_at AS source_landed_at
  FROM latest_{name}
)"""


def with_sql(*bodies: str, select: str) -> str:
    """A full statement from WITH-clause bodies and a final SELECT."""
    return "WITH " + ",".join(bodies) + "\n" + select


CURATED_PRODUCTS_SQL = curated_sql(PRODUCTS, formats=("csv",))
CURATED_ORDERS_SQL = curated_sql(ORDERS)
CURATED_ORDER_ITEMS_SQL = curated_sql(ORDER_ITEMS)

# Notification payload fields (null for text that is not JSON), as WITH-clause bodies.
EVENTS_SQL = """
parsed_events AS (
  SELECT event_id, received_at, payload,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.detail.bucket.name') END AS bucket,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.detail.object.key') END AS object_key,
    CASE WHEN json_valid(payload) THEN try_cast(json_extract_string(payload, '$.time') AS TIMESTAMPTZ) END AS event_time
  FROM arrival_events
),
first_events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, payload) AS delivery
    FROM parsed_events) WHERE delivery = 1
)"""

ROUTE_SQL = ("CASE WHEN strpos({k}, '/products/') > 0 THEN 'products' "
             "WHEN strpos({k}, '/orders/') > 0 THEN 'orders' "
             "WHEN strpos({k}, '/order-items/') > 0 THEN 'order_items' END")
