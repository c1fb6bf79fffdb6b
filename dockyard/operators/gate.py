"""The gate: route each landed file, pick its reader, check its header.

The gate decides per file, but runs as one DataFrame over the whole listing:
the file listing is joined to the per-file header summary and every decision
is a built-in column expression.  It never touches a file's data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.functions.keys import basename, file_format, lower_all, required_columns, route_dataset
from dockyard.specs import ALL_SPECS

VALID = "valid"
INVALID_SCHEMA = "invalid_schema"
PROCESSING_ERROR = "processing_error"
UNSUPPORTED_FORMAT = "unsupported_format"
UNRECOGNIZED_DATASET = "unrecognized_dataset"
MALFORMED_EVENT = "malformed_event"



def empty_names() -> "F.Column":
    """An empty array<string>."""
    return F.array().cast("array<string>")


def header_summary(file_sheets: DataFrame) -> DataFrame:
    """One row per readable file: the first sheet's header cells and the sheet count.

    Files that could not be read have no sheet rows and so no row here.
    """
    return file_sheets.groupBy("file_id").agg(
        F.max(F.when(F.col("sheet_index") == 0, F.col("header_cells"))).alias("first_header"),
        F.count(F.lit(1)).alias("sheets"),
    )


def probe_headers(landed_files: DataFrame, file_sheets: DataFrame) -> DataFrame:
    """Each landed file's lower-cased header (first sheet only) or a read error."""
    probed = landed_files.select("file_id").join(header_summary(file_sheets), "file_id", "left")
    return probed.select(
        "file_id",
        F.when(F.col("sheets").isNotNull(), lower_all("first_header")).alias("columns"),
        F.col("sheets").isNull().alias("error"),
    )


def missing_names(dataset, lowered_header) -> "F.Column":
    """Required names of ``dataset`` absent from the header, in required order."""
    return F.array_except(required_columns(dataset), F.coalesce(lowered_header, empty_names()))


def gate(landed_files: DataFrame, file_sheets: DataFrame, specs=ALL_SPECS) -> DataFrame:
    """Full gate decision per landed file.

    Columns: the landed_files columns, dataset, format, columns (lower-cased
    first-sheet header), readable, verdict, missing_columns, destination.
    Verdicts, first that applies: unrecognized_dataset, unsupported_format,
    processing_error (unreadable), invalid_schema (a required name absent),
    valid.  Rejected files go to 'rejected/<verdict>/<basename>', valid ones to
    'archived/<object_key>' once loaded; the others stay in place.
    """
    probed = landed_files.join(header_summary(file_sheets), "file_id", "left")
    dataset = route_dataset("object_key", specs)
    fmt = file_format("object_key")
    readable = F.col("sheets").isNotNull()
    columns = F.when(readable, lower_all("first_header"))
    staged = probed.select(
        *landed_files.columns,
        dataset.alias("dataset"),
        fmt.alias("format"),
        columns.alias("columns"),
        readable.alias("readable"),
    ).withColumn("_missing", missing_names(F.col("dataset"), F.col("columns")))
    verdict = (
        F.when(F.col("dataset").isNull(), F.lit(UNRECOGNIZED_DATASET))
        .when(F.col("format").isNull(), F.lit(UNSUPPORTED_FORMAT))
        .when(~F.col("readable"), F.lit(PROCESSING_ERROR))
        .when(F.size("_missing") > 0, F.lit(INVALID_SCHEMA))
        .otherwise(F.lit(VALID))
    )
    staged = staged.withColumn("verdict", verdict)
    return staged.select(
        *landed_files.columns,
        "dataset", "format", "columns", "readable", "verdict",
        F.when(F.col("verdict") == INVALID_SCHEMA, F.col("_missing"))
        .otherwise(empty_names()).alias("missing_columns"),
        quarantine_or_archive_destination(F.col("verdict"), F.col("object_key")).alias("destination"),
    )


def quarantine_or_archive_destination(verdict, key) -> "F.Column":
    """Where a file ends up: rejected/<verdict>/<basename>, archived/<key>, or null."""
    return (
        F.when(verdict.isin(INVALID_SCHEMA, PROCESSING_ERROR),
               F.concat(F.lit("rejected/"), verdict, F.lit("/"), basename(key)))
        .when(verdict == VALID, F.concat(F.lit("archived/"), key))
    )


def check_headers(gated: DataFrame) -> DataFrame:
    """Routed, readable files: the required names their header lacks."""
    return gated.filter(F.col("dataset").isNotNull() & F.col("readable")).select(
        "file_id", "dataset",
        missing_names(F.col("dataset"), F.col("columns")).alias("missing_columns"),
    ).withColumn("passes", F.size("missing_columns") == 0)


def accepted_files(gated: DataFrame, dataset: str | None = None) -> DataFrame:
    """Files the gate accepts, optionally of one dataset."""
    ok = gated.filter(F.col("verdict") == VALID)
    if dataset is not None:
        ok = ok.filter(F.col("dataset") == dataset)
    return ok


def reupload_detection(landed_files: DataFrame) -> DataFrame:
    """Keys stored more than once; identical when every version has one etag."""
    version = F.struct("landed_at", "file_id")
    return (
        landed_files.groupBy("bucket", "object_key")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("etag").alias("distinct_contents"),
            F.min(version).alias("_first"),
            F.max(version).alias("_last"),
        )
        .filter(F.col("versions") >= 2)
        .select(
            "bucket", "object_key", "versions", "distinct_contents",
            (F.col("distinct_contents") == 1).alias("identical"),
            F.col("_first.file_id").alias("first_file_id"),
            F.col("_last.file_id").alias("last_file_id"),
        )
    )


def header_drift(gated: DataFrame, file_sheets: DataFrame) -> DataFrame:
    """Distinct header layouts per dataset, with their use and conformance."""
    routed = gated.filter(F.col("dataset").isNotNull()).select("file_id", "dataset", "landed_at")
    sheets = file_sheets.join(routed, "file_id")
    return (
        sheets.groupBy("dataset", "header_cells")
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count(F.lit(1)).alias("sheets"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
        .withColumn("conforms", F.size(missing_names(F.col("dataset"), lower_all("header_cells"))) == 0)
    )


def ragged_sheets(gated: DataFrame, file_sheets: DataFrame) -> DataFrame:
    """Later sheets of accepted workbooks that lack a required column."""
    valid = accepted_files(gated).select("file_id", "dataset")
    later = file_sheets.filter(F.col("sheet_index") > 0).join(valid, "file_id")
    return (
        later.select(
            "file_id", "sheet_index", "sheet_name",
            missing_names(F.col("dataset"), lower_all("header_cells")).alias("missing_columns"),
        )
        .filter(F.size("missing_columns") > 0)
    )
