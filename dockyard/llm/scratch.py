"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockyard.session import new_work_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    That cuts its lineage, so a lost executor costs no recomputation, and lets
    the planner choose later joins by the table's real size.
    """
    path = new_work_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
