"""A content-addressed web archive.

An archive is a folder of two Parquet tables.  `payloads` holds the bytes of
each distinct payload once, under their SHA-256 digest; `headers` holds the
exact WARC header of every record with the digest of its payload.  A join of
both gives back the original records.  Of the records with equal payloads, the
one with the largest page id is the response; the others are revisits that
refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.session import new_work_folder

HEX_DIGITS_OF_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
#: What a revisit record means, as the standard names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LINE_END = "\r\n"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32: four groups of 40 bits, 8 digits each."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), HEX_DIGITS_OF_32, BASE_32)


def _header(date: str) -> Column:
    """The header of a record, from the columns of `write_archive`."""
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    record = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(record(F.col("page_id")), F.lit("<urn:page:unknown>"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.concat(F.lit("WARC-Refers-To: "), record(F.col("refers_to"))),
        F.when(F.col("record_type") == "revisit", f"WARC-Profile: {SAME_PAYLOAD}"),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(F.col("record_type") == "response", F.col("bytes")).otherwise(0).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE_END, *lines), F.lit(LINE_END + LINE_END))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of `pages` (page_id, url, html; other columns are ignored).

    A null html is an empty payload.  Payloads under `least_bytes` are always
    responses.  Rows that repeat both page id and payload are all responses and
    share the stored payload; a null page id counts as smaller than any other.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    facts = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"), sha1_base32(F.col("payload")).alias("sha1"))
    newest = rows.groupBy("digest").agg(F.max("page_id").alias("newest"))
    revisit = F.col("newest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("newest")) & (F.col("bytes") >= least_bytes)
    records = (
        facts.join(newest, "digest")
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("newest")))
    )
    records.select("page_id", "digest", _header(date).alias("header")).write.parquet(f"{folder}/headers")
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads with their length and SHA-1, each checked against the digest it is stored under."""
    stored = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload: "), F.col("digest"))).cast("binary")
    )
    return stored.select("digest", intact.alias("payload")).select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest")
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: page_id, header and full payload, also of revisits, with the fields of the header."""
    headers = spark.read.schema("page_id bigint, digest string, header string").parquet(f"{folder}/headers")
    field = lambda pattern: F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))
    return headers.join(read_payloads(spark, folder), "digest").select(
        "page_id",
        "header",
        "payload",
        "payload_bytes",
        "payload_digest",
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
    )


def export_files(records: DataFrame, folder: str) -> None:
    """Write records as plain WARC files, one for each task."""
    block = F.when(F.col("record_type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    records.select(F.concat("header", block)).write.option("lineSep", LINE_END + LINE_END).text(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and tell, from the archive read back, how each is stored."""
    archive = new_work_folder(spark, "warc")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_records(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
