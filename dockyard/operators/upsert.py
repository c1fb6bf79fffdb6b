"""Key-based upsert (merge) of a batch into a table, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``.

    A target row whose key is in the source is replaced whole by the source
    row (nulls included); source rows with new keys are inserted; other target
    rows stay; nothing is deleted.  The source must hold unique, non-null keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))
