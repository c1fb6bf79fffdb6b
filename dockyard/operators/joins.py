"""Joins against sides that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``large`` to ``small``, such as a manifest with one row per file.

    No side is counted in advance: adaptive execution ships ``small`` to every
    task if its measured size allows that, and else splits skewed partitions.
    ``how`` is taken from the large side's point of view ("inner", "left",
    "left_semi" or "left_anti").
    """
    return large.join(small, on=on, how=how)


def join_manifest(rows: DataFrame, manifest: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``manifest``, which has at most one narrow row per file, event or date.

    The manifest goes to every task, so that the rows are joined where they are
    read and not shuffled first, however large Spark takes the manifest to be.
    """
    return rows.join(F.broadcast(manifest), on=on, how=how)
