"""Compare two deliveries of the store's data before one replaces the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.plans.curate import gated, listing_plan, zone
from dockyard.plans.ingest import delivered_zone
from dockyard.specs import ALL_SPECS, DatasetSpec


def differences(first: DataFrame, second: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The keys that only one of two tables of a dataset holds, or whose rows differ, with the columns that do.

    Keys are unique and compare as exact text, values by value; null equals
    only null, and not-a-number only itself.
    """
    rest = [column for column in spec.columns if column != spec.key]
    sides = [table.select(F.col(spec.key).alias("record_key"), F.struct(*rest).alias(name)) for name, table in (("_1", first), ("_2", second))]
    differs = [F.when(~F.col(f"_1.{column}").eqNullSafe(F.col(f"_2.{column}")), F.lit(column)) for column in rest]
    status = F.when(F.col("_2").isNull(), "only_first").when(F.col("_1").isNull(), "only_second").otherwise("different")
    columns = F.when(status == "different", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return (
        sides[0].join(sides[1], "record_key", "full")
        .select(F.lit(spec.name).alias("dataset"), "record_key", status.alias("status"), columns.alias("differing_columns"))
        .filter("status != 'different' or size(differing_columns) > 0")
    )


def reconcile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tables loaded from the landing zone and those loaded from the delivered files disagree."""
    landed, delivered = zone(spark, folder), delivered_zone(spark.read.parquet(f"{folder}/file_objects.parquet"))
    gates = gated(landed), gated(delivered)
    return reduce(DataFrame.unionByName, [
        differences(listing_plan(landed, spec, gates[0], spec.load_formats).table(), listing_plan(delivered, spec, gates[1]).table(), spec)
        for spec in ALL_SPECS
    ])
