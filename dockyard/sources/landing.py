"""The landing zone as tables.

A landing zone is described by six Parquet tables, all in one folder:

* ``landed_files``   one row per stored object version (file_id, bucket,
  object_key, landed_at, size_bytes, etag);
* ``file_sheets``    one row per sheet of each readable file, with the header
  cells as written (file_id, sheet_index, sheet_name, header_cells);
* ``arrival_events`` one row per delivered object-created notification
  (event_id, received_at, payload JSON text);
* ``product_rows``, ``order_rows``, ``order_item_rows``  the data rows of the
  files, one row per (file_id, sheet_index, row_no), all cells as text, bound
  to the dataset's columns by header name, plus ``extras`` for cells under
  other headers.

The raw-file readers in :mod:`dockyard.sources.files` produce the same row
shape from CSV and XLSX files, so everything downstream works on either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.specs import DatasetSpec

LANDED_FILES_COLUMNS = ("file_id", "bucket", "object_key", "landed_at", "size_bytes", "etag")
FILE_SHEETS_COLUMNS = ("file_id", "sheet_index", "sheet_name", "header_cells")
ARRIVAL_EVENTS_COLUMNS = ("event_id", "received_at", "payload")
ROW_POSITION_COLUMNS = ("file_id", "sheet_index", "row_no")


@dataclass(frozen=True)
class LandingZone:
    """Lazy handles on the intake tables stored in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def landed_files(self) -> DataFrame:
        return self.table("landed_files").select(*LANDED_FILES_COLUMNS)

    def file_sheets(self) -> DataFrame:
        return self.table("file_sheets").select(*FILE_SHEETS_COLUMNS)

    def arrival_events(self) -> DataFrame:
        return self.table("arrival_events").select(*ARRIVAL_EVENTS_COLUMNS)

    def rows(self, spec: DatasetSpec) -> DataFrame:
        """Data rows of ``spec``'s row table: position, contract columns, extras."""
        return self.table(spec.rows_table).select(*ROW_POSITION_COLUMNS, *spec.columns, "extras")


class SelectedFiles:
    """The part of a landing zone that belongs to some of its files.

    ``files`` has a row per file (file_id, bucket, object_key, landed_at, ...).
    Scans of the other tables are limited to the range of the files' ids, which
    skips most of a table whose rows lie in order of arrival.
    """

    def __init__(self, zone: LandingZone, files: DataFrame):
        self.spark, self.zone, self.files = zone.spark, zone, files
        self.least, self.most = files.agg(F.min("file_id"), F.max("file_id")).first()

    def _of_files(self, table: DataFrame) -> DataFrame:
        near = table.filter(F.col("file_id").between(self.least, self.most)) if self.least is not None else table.limit(0)
        return near.join(self.files.select("file_id"), "file_id", "left_semi").select(*table.columns)

    def landed_files(self) -> DataFrame:
        return self.files.select(*LANDED_FILES_COLUMNS)

    def file_sheets(self) -> DataFrame:
        return self._of_files(self.zone.file_sheets())

    def arrival_events(self) -> DataFrame:
        return self.zone.arrival_events()

    def rows(self, spec: DatasetSpec) -> DataFrame:
        return self._of_files(self.zone.rows(spec))
