"""Intake jobs: what landed, what was notified, and what the gate decides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.keys import file_format, route_dataset
from dockyard.operators import events as event_ops
from dockyard.operators import gate as gate_ops
from dockyard.plans.curate import EVENTS_SQL, GATE_SQL, ROUTE_SQL, gated, with_sql, zone


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset of every object key seen in the listing or in well-formed notifications."""
    z = zone(spark, folder)
    return event_ops.route_keys(z.landed_files(), z.arrival_events(), route_dataset)


def detect_format(spark: SparkSession, folder: str) -> DataFrame:
    """Reader of each landed file from its suffix; unsupported files are flagged."""
    files = zone(spark, folder).landed_files()
    fmt = file_format("object_key")
    return files.select("file_id", "object_key", fmt.alias("format"), fmt.isNotNull().alias("supported"))


def probe_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased first-sheet header of each landed file, or a read error."""
    z = zone(spark, folder)
    return gate_ops.probe_headers(z.landed_files(), z.file_sheets())


def check_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns missing from each routed, readable file's header."""
    return gate_ops.check_headers(gated(zone(spark, folder)))


def gate_files(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's verdict and destination for every landed file."""
    return gated(zone(spark, folder)).select(
        "file_id", "object_key", "dataset", "format", "verdict", "missing_columns", "destination"
    )


def parse_arrival_events(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket and key per notification delivery, with malformed and redelivery flags."""
    return event_ops.parse_arrival_events(zone(spark, folder).arrival_events())


def dedup_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event id: first delivery, its payload and the delivery count."""
    return event_ops.dedup_arrivals(zone(spark, folder).arrival_events())


def reupload_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Object keys stored more than once, identical or changed."""
    return gate_ops.reupload_detection(zone(spark, folder).landed_files())


def unmatched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed notifications naming no object landed by their arrival."""
    z = zone(spark, folder)
    return event_ops.unmatched_events(z.arrival_events(), z.landed_files())


def files_without_event(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-zone files never named by a notification, for a sweep to pick up."""
    z = zone(spark, folder)
    return event_ops.files_without_event(z.arrival_events(), z.landed_files())


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts per dataset and whether they conform."""
    z = zone(spark, folder)
    return gate_ops.header_drift(gated(z), z.file_sheets())


def ragged_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Later workbook sheets lacking a required column (the gate sees only the first)."""
    z = zone(spark, folder)
    return gate_ops.ragged_sheets(gated(z), z.file_sheets())


# Reference SQL (DuckDB) for the tests.

GATE_FILES_SQL = with_sql(GATE_SQL, select="""
SELECT file_id, object_key, dataset, format, verdict,
  CASE WHEN verdict = 'invalid_schema' THEN missing ELSE []::VARCHAR[] END AS missing_columns,
  CASE WHEN verdict IN ('invalid_schema', 'processing_error')
         THEN 'rejected/' || verdict || '/' || string_split(object_key, '/')[-1]
       WHEN verdict = 'valid' THEN 'archived/' || object_key END AS destination
FROM gate""")

PROBE_HEADERS_SQL = with_sql(GATE_SQL, select="SELECT file_id, columns, NOT readable AS error FROM gate")

CHECK_HEADERS_SQL = with_sql(GATE_SQL, select="""
SELECT file_id, dataset, missing AS missing_columns, len(missing) = 0 AS passes
FROM gate WHERE dataset IS NOT NULL AND readable""")

DETECT_FORMAT_SQL = with_sql(GATE_SQL, select="SELECT file_id, object_key, format, format IS NOT NULL AS supported FROM gate")

DEDUP_ARRIVALS_SQL = """
SELECT event_id, min(received_at) AS first_received_at,
       arg_min(payload, (received_at, payload)) AS payload, count(*) AS deliveries
FROM arrival_events GROUP BY event_id"""

REUPLOAD_DETECTION_SQL = """
SELECT bucket, object_key, count(*) AS versions, count(DISTINCT etag) AS distinct_contents,
       count(DISTINCT etag) = 1 AS identical,
       arg_min(file_id, (landed_at, file_id)) AS first_file_id,
       arg_max(file_id, (landed_at, file_id)) AS last_file_id
FROM landed_files GROUP BY bucket, object_key HAVING count(*) >= 2"""

HEADER_DRIFT_SQL = with_sql(GATE_SQL, select="""
SELECT g.dataset, s.header_cells, count(DISTINCT s.file_id) AS files, count(*) AS sheets,
       min(g.landed_at) AS first_seen, max(g.landed_at) AS last_seen,
       bool_and(len(list_filter(q.required_names, lambda n: NOT coalesce(
         list_contains(list_transform(s.header_cells, lambda x: lower(x)), n), false))) = 0) AS conforms
FROM file_sheets s JOIN gate g USING (file_id) JOIN required q ON q.dataset = g.dataset
GROUP BY g.dataset, s.header_cells""")

RAGGED_SHEETS_SQL = with_sql(GATE_SQL, select="""
SELECT * FROM (
  SELECT s.file_id, s.sheet_index, s.sheet_name,
    list_filter(q.required_names, lambda n: NOT coalesce(
      list_contains(list_transform(s.header_cells, lambda x: lower(x)), n), false)) AS missing_columns
  FROM file_sheets s JOIN gate g USING (file_id) JOIN required q ON q.dataset = g.dataset
  WHERE s.sheet_index > 0 AND g.verdict = 'valid'
) WHERE len(missing_columns) > 0""")

ROUTE_FILES_SQL = with_sql(EVENTS_SQL, select=f"""
SELECT object_key, {ROUTE_SQL.format(k='object_key')} AS dataset FROM (
  SELECT object_key FROM landed_files
  UNION SELECT object_key FROM parsed_events WHERE bucket IS NOT NULL AND object_key IS NOT NULL)""")

PARSE_ARRIVAL_EVENTS_SQL = with_sql(EVENTS_SQL, select="""
SELECT event_id, received_at, bucket, object_key, event_time,
       bucket IS NULL OR object_key IS NULL AS malformed,
       row_number() OVER (PARTITION BY event_id ORDER BY received_at, payload) > 1 AS redelivery
FROM parsed_events""")

UNMATCHED_EVENTS_SQL = with_sql(EVENTS_SQL, select="""
SELECT event_id, received_at, bucket, object_key FROM first_events p
WHERE bucket IS NOT NULL AND object_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM landed_files l
  WHERE l.bucket = p.bucket AND l.object_key = p.object_key AND l.landed_at <= p.received_at)""")

FILES_WITHOUT_EVENT_SQL = with_sql(EVENTS_SQL, """
named AS (
  SELECT (SELECT arg_max(l.file_id, (l.landed_at, l.file_id)) FROM landed_files l
          WHERE l.bucket = p.bucket AND l.object_key = p.object_key AND l.landed_at <= p.received_at) AS file_id
  FROM parsed_events p WHERE bucket IS NOT NULL AND object_key IS NOT NULL
)""", select="""
SELECT file_id, bucket, object_key, landed_at FROM landed_files
WHERE starts_with(object_key, 'raw/')
  AND file_id NOT IN (SELECT file_id FROM named WHERE file_id IS NOT NULL)""")
