"""Raw CSV and XLSX files as a landing zone.

:class:`ScannedZone` lists the objects under a folder (``<root>/<bucket>/<key>``)
and decodes them on the executors into the same tables the rest of the
library reads: ``landed_files`` (one row per object version), ``file_sheets``
(header cells per sheet) and one cell-row table per dataset, bound to the
dataset's columns by lower-cased header name (extra columns kept in order in
``extras``).  Files decode in parallel, one file per task call; a file that
fails to decode only loses its own sheets (the gate then calls it a
processing error).  The listing selects no file content, so it stays a
metadata-only scan.
"""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.keys import file_format, route_dataset
from dockyard.sources.large_csv import read_rows, splittable
from dockyard.sources.xlsx import read_workbook
from dockyard.specs import DatasetSpec

CELL_SCHEMA = "file_id bigint, sheet_index int, sheet_name string, row_no int, cells array<string>, error string"
BATCH_ROWS = 10_000
#: Python's CSV reader refuses cells over this length; by default it is only 131,072.
LONGEST_CELL = 2**31 - 1


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """One row per object under ``root``: file_id, bucket, object_key, landed_at, size_bytes, path.

    The listing is file-system metadata only (like Spark's own file index it
    is gathered on the driver); empty objects are listed too.  ``file_id``
    identifies the version (path, modification time, size).
    """
    from pyarrow import fs as pafs

    from dockyard.sinks.fs import resolve

    filesystem, base = resolve(root.rstrip("/"))
    entries = []
    for info in filesystem.get_file_info(pafs.FileSelector(base, recursive=True)):
        if info.type != pafs.FileType.File:
            continue
        rel = info.path[len(base):].lstrip("/")
        bucket, _, key = rel.partition("/")
        if not key or (prefix and not key.startswith(prefix)):
            continue
        entries.append((f"file:{info.path}" if "://" not in root else info.path, bucket, key,
                        info.mtime, int(info.size)))
    schema = "path string, bucket string, object_key string, landed_at timestamp, size_bytes bigint"
    out = spark.createDataFrame(entries, schema)
    version = F.xxhash64(F.col("path"), F.col("landed_at"), F.col("size_bytes"))
    return out.withColumn("file_id", F.abs(version)).withColumn("etag", F.lit(None).cast("string"))


def _decode(batches):
    csv.field_size_limit(LONGEST_CELL)
    for batch in batches:
        out, size = [], 0
        for file_id, path, content in zip(batch["file_id"], batch["path"], batch["content"]):
            try:
                if path.endswith(".xlsx"):
                    rows = list(read_workbook(bytes(content)))
                elif path.endswith(".csv"):
                    text = bytes(content).decode("utf-8-sig")
                    if not text.strip():
                        raise ValueError("empty file")
                    lines = csv.reader(io.StringIO(text, newline=""))
                    # A blank line is no row; one of only commas is.
                    rows = [(0, None, i, [cell or None for cell in line]) for i, line in enumerate(filter(None, lines))]
                else:
                    rows = []
                out.extend((file_id, *row, None) for row in rows)
            except Exception as exc:  # one unreadable file fails only itself
                out.append((file_id, None, None, None, None, f"{type(exc).__name__}: {exc}"))
            if len(out) >= BATCH_ROWS:
                yield pd.DataFrame(out, columns=["file_id", "sheet_index", "sheet_name", "row_no", "cells", "error"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=["file_id", "sheet_index", "sheet_name", "row_no", "cells", "error"])


def decode_files(spark: SparkSession, root: str, listed: DataFrame) -> DataFrame:
    """Every row of every sheet of the listed CSV and XLSX files (row_no 0 = header)."""
    from dockyard.session import ship_package

    ship_package(spark)
    readable = listed.filter(F.col("object_key").endswith(".csv") | F.col("object_key").endswith(".xlsx"))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root.rstrip("/"))
             .select("path", "content"))
    wanted = readable.select("file_id", F.regexp_replace("path", "^file:", "").alias("_p"))
    blobs = files.withColumn("_p", F.regexp_replace("path", "^file:", "")).join(wanted, "_p").select(
        "file_id", "path", "content")
    return blobs.mapInPandas(_decode, CELL_SCHEMA)


HEADER_SCHEMA = "file_id bigint, sheet_index int, sheet_name string, header_cells array<string>, error string"


def _probe(batches):
    from pyarrow import fs as pafs

    from dockyard.sinks.fs import resolve
    from dockyard.sources.xlsx import read_headers

    csv.field_size_limit(LONGEST_CELL)
    for batch in batches:
        out = []
        for file_id, path in zip(batch["file_id"], batch["path"]):
            try:
                filesystem, p = resolve(path)
                if filesystem.get_file_info(p).size == 0:
                    raise ValueError("empty file")
                if path.endswith(".csv"):
                    with filesystem.open_input_stream(p) as f:
                        text = io.TextIOWrapper(f, encoding="utf-8-sig", errors="replace", newline="")
                        first = next(csv.reader(text), [])
                    out.append((file_id, 0, None, first, None))
                elif path.endswith(".xlsx"):
                    with filesystem.open_input_file(p) as f:
                        for sheet_index, name, header in read_headers(f):
                            out.append((file_id, sheet_index, name, header, None))
            except Exception as exc:  # one unreadable file fails only itself
                out.append((file_id, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["file_id", "sheet_index", "sheet_name", "header_cells", "error"])


def probe_file_headers(spark: SparkSession, listed: DataFrame) -> DataFrame:
    """Header cells of every sheet of the listed files, reading only the file heads.

    CSV files are read up to the end of their first record; workbooks through their zip
    directory and the first row of each sheet.  A file that cannot be read
    yields one row with ``error`` set and no sheets.
    """
    from dockyard.session import ship_package

    ship_package(spark)
    readable = listed.filter(F.col("object_key").endswith(".csv") | F.col("object_key").endswith(".xlsx"))
    return readable.select("file_id", "path").mapInPandas(_probe, HEADER_SCHEMA)


def bind_cells(cells: DataFrame, sheets: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Data rows as ``spec``'s columns, matched by lower-cased header name; other columns in ``extras``."""
    header = F.transform(F.col("header_cells"), lambda h: F.lower(h))
    names = F.array(*[F.lit(c) for c in spec.columns])
    rows = cells.filter(F.col("row_no") > 0).join(
        sheets.select("file_id", "sheet_index", "header_cells"), ["file_id", "sheet_index"])
    bound = [
        F.when(F.array_position(header, c) > 0, F.try_element_at(F.col("cells"), F.array_position(header, c).cast("int")))
        .alias(c)
        for c in spec.columns
    ]
    positions = F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1)))
    extra_positions = F.filter(positions, lambda i: (i <= F.size(header)) & ~F.array_contains(names, F.coalesce(F.element_at(header, i), F.lit(""))))
    extras = F.transform(extra_positions, lambda i: F.try_element_at(F.col("cells"), i))
    return rows.select("file_id", "sheet_index", "row_no", *bound, extras.alias("extras"))


class DeliveredZone:
    """A landing zone made of whole files in a table: file_id, bucket, object_key, landed_at and content.

    Only files in a dataset's folder and of a known format are decoded.
    """

    def __init__(self, files: DataFrame):
        from dockyard.session import checkpoint_root, ship_package

        self.spark = files.sparkSession
        checkpoint_root(self.spark)
        ship_package(self.spark)
        key = F.col("object_key")
        self._landed = files.select(
            "file_id", "bucket", "object_key", "landed_at", F.octet_length("content").cast("long").alias("size_bytes"),
            F.md5("content").alias("etag")).checkpoint(eager=True)
        readable = files.filter(route_dataset(key).isNotNull() & file_format(key).isNotNull())
        # A few files a task, as a large workbook unfolds to many times its size.
        spread = readable.select("file_id", key.alias("path"), "content").repartition("file_id")
        self._cells = spread.mapInPandas(_decode, CELL_SCHEMA).checkpoint(eager=True)

    def landed_files(self) -> DataFrame:
        return self._landed.select("file_id", "bucket", "object_key", "landed_at", "size_bytes", "etag")

    def file_sheets(self) -> DataFrame:
        return self._cells.filter(F.col("row_no") == 0).select(
            "file_id", "sheet_index", "sheet_name", F.col("cells").alias("header_cells"))

    def arrival_events(self) -> DataFrame:
        return self.spark.createDataFrame([], "event_id string, received_at timestamp, payload string")

    def rows(self, spec: DatasetSpec) -> DataFrame:
        return bind_cells(self._cells, self.file_sheets(), spec)


def split_files(spark: SparkSession, listed: DataFrame, split_from: int) -> DataFrame | None:
    """Every row of the listed CSV files of at least ``split_from`` bytes that can be split over tasks; None if there are none."""
    large = listed.filter(F.col("object_key").endswith(".csv") & (F.col("size_bytes") >= split_from))
    paths = {row["file_id"]: re.sub("^file:/+", "/", row["path"]) for row in large.select("file_id", "path").collect()}
    plain = splittable(spark, list(paths.values())) if paths else set()
    if not plain:
        return None
    files = large.filter(F.col("file_id").isin([file_id for file_id, path in paths.items() if path in plain]))
    headers = probe_file_headers(spark, files).filter("error is null").checkpoint(eager=True)
    by_path = {paths[row["file_id"]]: row["header_cells"] for row in headers.collect()}
    names = spark.createDataFrame([(file_id, path) for file_id, path in paths.items()], "file_id bigint, path string")
    sheet = [F.lit(0).alias("sheet_index"), F.lit(None).cast("string").alias("sheet_name")]
    error = F.lit(None).cast("string").alias("error")
    first = F.transform("header_cells", lambda cell: F.nullif(cell, F.lit("")))
    rows = read_rows(spark, by_path).join(F.broadcast(names), "path").select("file_id", *sheet, "row_no", "cells", error)
    return headers.select("file_id", *sheet, F.lit(0).alias("row_no"), first.alias("cells"), error).unionByName(rows)


class ScannedZone(DeliveredZone):
    """A landing zone read from the objects themselves instead of prepared tables.

    CSV files of at least ``split_from`` bytes are split over tasks; all other
    files are decoded whole, each by one task.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", split_from: int = 64 << 20):
        from dockyard.session import checkpoint_root

        checkpoint_root(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._landed = list_objects(spark, self.root, prefix).checkpoint(eager=True)
        split = split_files(spark, self._landed, split_from)
        if split is None:
            self._cells = decode_files(spark, self.root, self._landed).checkpoint(eager=True)
            return
        split = split.checkpoint(eager=True)
        whole = self._landed.join(split.filter("row_no = 0").select("file_id"), "file_id", "left_anti")
        self._cells = decode_files(spark, self.root, whole).checkpoint(eager=True).unionByName(split)

    def objects(self) -> DataFrame:
        """The listing with each object's full path."""
        return self._landed
