"""Large CSV files through Spark's own reader, which splits one file over many tasks.

Files with equal headers are read in one scan.  Splitting works line by line, so
only files whose records are single lines can be read this way; the others are
left to the reader that takes a file whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def local_name(path: Column) -> Column:
    """A path as file systems know it, from the escaped URI that Spark reports."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, "^file:/+", "/")


def splittable(spark: SparkSession, paths: list[str]) -> set[str]:
    """Those of the files in which every record is a line of valid text.

    A line with an odd number of quotes belongs to a record that goes on in
    the next line.  Lines of white space are rows that Spark's reader skips.
    """
    lines = spark.read.text(paths).select(local_name(F.col("_metadata.file_path")).alias("path"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    unusual = lines.filter((quotes % 2 == 1) | F.contains("value", F.lit("�")) | F.col("value").rlike(r"^\s+$"))
    return set(paths) - {row["path"] for row in unusual.select("path").distinct().collect()}


def read_rows(spark: SparkSession, headers: dict[str, list[str]]) -> DataFrame:
    """The data rows of the files in ``headers`` (path: header cells): path, row_no from 1, cells.

    The rows must be numbered from one reading of the files, so they are checkpointed.
    """
    by_header: dict[tuple, list[str]] = {}
    for path, header in headers.items():
        by_header.setdefault(tuple(header), []).append(path)
    scans = []
    for header, paths in by_header.items():
        names = [f"c{at}" for at in range(len(header))]
        rows = spark.read.schema(", ".join(f"{name} string" for name in names)).csv(paths, header=True, escape='"')
        scans.append(rows.select(
            local_name(F.col("_metadata.file_path")).alias("path"), F.col("_metadata.file_block_start").alias("start"),
            F.array(*(F.nullif(name, F.lit("")) for name in names)).alias("cells")))
    read = reduce(DataFrame.unionByName, scans).withColumn("at", F.monotonically_increasing_id()).checkpoint(eager=True)
    # One row per part of a file: where its rows start among all rows, and how many come before it in the file.
    parts = read.groupBy("path", "start").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("before", F.coalesce(earlier, F.lit(0))).drop("rows")
    row_no = (F.col("at") - F.col("first") + F.col("before") + 1).cast("int")
    return read.join(F.broadcast(parts), ["path", "start"]).select("path", row_no.alias("row_no"), "cells")
