"""Data rows of accepted files: binding, key checks, in-batch dedup, typing.

A *load unit* is one application of one file to a table: for a folder listing
it is an accepted file in landing order, for notifications it is an event in
arrival order.  Units carry ``unit`` (an id), ``file_id``, ``format`` and
``unit_order`` (a struct that sorts units in the order they are applied).

Everything below works on all units at once.  Loading units one after the
other with whole-row upserts leaves, for every key, the last valid occurrence
in (unit order, sheet, row) order -- so the final table is one aggregation by
key, and per-unit facts (counts, rejects, change feed) are aggregations by
(unit, key).  Both pre-aggregate on the map side, so a hot key or a huge
file does not land in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockyard.functions.parsing import empty_to_null, parse_typed
from dockyard.operators.gate import accepted_files
from dockyard.operators.joins import join_manifest
from dockyard.specs import DatasetSpec

UNIT_COLUMNS = ("unit", "file_id", "format")
#: Up to so many rows of one key go to a task as they are.
FEW_COPIES = 1_000_000


def unit_order(t: Column, n: Column, s: Column) -> Column:
    """Sort key of a load unit: a time, then a number, then a text tie-breaker."""
    return F.struct(t.cast("timestamp").alias("t"), n.cast("bigint").alias("n"), s.cast("string").alias("s"))


def listing_units(gated: DataFrame, spec: DatasetSpec, as_of=None) -> DataFrame:
    """One unit per accepted file of ``spec``, in landing order (landed_at, file_id).

    With ``as_of`` (a time or its ISO text, in UTC unless it says otherwise),
    only files landed by then.
    """
    files = accepted_files(gated, spec.name)
    if as_of is not None:
        moment = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
        files = files.filter(F.col("landed_at") <= F.lit(moment))
    return files.select(
        F.col("file_id").cast("string").alias("unit"),
        unit_order(F.col("landed_at"), F.col("file_id"), F.lit("")).alias("unit_order"),
        "file_id", "format",
    )


def loadable_units(gated: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The units of :func:`listing_units` whose format the dataset's load takes."""
    units = listing_units(gated, spec)
    return units if spec.load_formats is None else units.filter(F.col("format").isin(*spec.load_formats))


def sequence_units(units: DataFrame) -> DataFrame:
    """Number the units 1, 2, ... in unit order (``unit_seq``).

    The manifest has one row per file or event, so numbering it in one
    ordered pass is cheap; a number sorts faster than the order struct in the
    per-key aggregations that follow.
    """
    if "unit_seq" in units.columns:
        return units
    return units.withColumn("unit_seq", F.row_number().over(Window.orderBy("unit_order")).cast("bigint"))


def bind_rows(rows: DataFrame, units: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The units' data rows in read form: CSV '' cells become null, workbook cells stay.

    The row table is read in place.  Units keep their number (``unit_seq``), if
    they have one.
    """
    kept = [*UNIT_COLUMNS, *(["unit_seq"] if "unit_seq" in units.columns else [])]
    joined = join_manifest(rows, units.select(*kept), "file_id")
    is_csv = F.col("format") == F.lit("csv")
    return joined.select(
        *kept, "sheet_index", "row_no",
        *[empty_to_null(c, is_csv).alias(c) for c in spec.columns],
        "extras",
    )


def key_rejected(spec: DatasetSpec, key: Column | None = None) -> Column:
    """True when a row's key fails the dataset's key rule."""
    k = F.col(spec.key) if key is None else key
    bad = k.isNull()
    if spec.reject_empty:
        bad = bad | (k == F.lit(""))
    return bad


def key_split(bound: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Every bound row with its key and whether the key rule rejects it."""
    return bound.select(
        F.lit(spec.name).alias("dataset"), "file_id", "sheet_index", "row_no",
        F.col(spec.key).alias("record_key"), key_rejected(spec).alias("rejected"),
    )


def maybe_rejected(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The rows, not yet bound to units, that the key rule may reject: those without a key or with an empty one."""
    return rows.filter(F.col(spec.key).isNull() | (F.col(spec.key) == F.lit("")))


def survivors(bound: DataFrame, spec: DatasetSpec, units: DataFrame) -> DataFrame:
    """One row per (unit, key): its copies and its last row by (sheet_index, row_no).

    Null keys form one group.  ``rejected`` marks groups whose key fails the
    key rule; under the strict policy all their rows are rejects, under
    dedup-first only the surviving row is.  The unit's order and sequence
    number come from the (small) manifest after the aggregation.
    """
    last = F.max(F.struct("sheet_index", "row_no", *spec.columns))
    grouped = bound.groupBy("unit", F.col(spec.key).alias("record_key")).agg(
        F.count(F.lit(1)).alias("copies"), last.alias("_last")
    )
    manifest = sequence_units(units).select("unit", "unit_seq", "unit_order", "file_id")
    grouped = join_manifest(grouped, manifest, "unit")
    return grouped.select(
        "unit", "unit_seq", "unit_order", "file_id", "record_key", "copies",
        F.col("_last.sheet_index").alias("sheet_index"), F.col("_last.row_no").alias("row_no"),
        *[F.col(f"_last.{c}").alias(c) for c in spec.columns],
        key_rejected(spec, F.col("record_key")).alias("rejected"),
    )


def keys_per_unit(bound: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One row per (unit, key), as :func:`survivors` has it, but without the cells of the last row.

    Keys go to one task each, with only their unit's number, so that aggregations
    by unit and key and those by key alone share one pass and one shuffle.
    """
    keys = bound.select("unit", "unit_seq", F.col(spec.key).alias("record_key")).repartition("record_key")
    return keys.groupBy("record_key", "unit_seq").agg(F.count(F.lit(1)).alias("copies"), F.max("unit").alias("unit")).withColumn(
        "rejected", key_rejected(spec, F.col("record_key")))


def last_rejected(bound: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The groups of :func:`survivors` that the key rule rejects: the last row of each (unit, rejected key)."""
    last = F.max(F.struct("sheet_index", "row_no", *spec.columns))
    return bound.filter(key_rejected(spec)).groupBy("unit", "file_id", F.col(spec.key).alias("record_key")).agg(
        last.alias("_last")).select("unit", "file_id", "_last.*", F.lit(True).alias("rejected"))


def loaded_rows(surv: DataFrame) -> DataFrame:
    """Survivors that are upserted: one per unit and valid key."""
    return surv.filter(~F.col("rejected"))


def valid_rows(bound: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The numbered units' rows that pass the key rule, repeated keys included."""
    return bound.withColumn("record_key", F.col(spec.key)).filter(~key_rejected(spec))


def latest_per_key(loaded: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Last row per key in (unit order, sheet, row) order, with its source.

    Takes the survivors that are upserted or, with the same result and one
    aggregation less, all valid rows.

    This is the table that applying the units one after the other with
    whole-row upserts produces.  Columns: the read columns plus
    ``source_file_id`` and ``source_seq``.
    """
    newest = F.max(F.struct("unit_seq", "sheet_index", "row_no", "file_id", *spec.columns))
    return loaded.groupBy("record_key").agg(newest.alias("_v")).select(
        *[F.col(f"_v.{c}").alias(c) for c in spec.columns],
        F.col("_v.file_id").alias("source_file_id"),
        F.col("_v.unit_seq").alias("source_seq"),
    )


def latest_typed(valid: DataFrame, spec: DatasetSpec, columns: Sequence[str] | None = None, few_copies: bool = False) -> DataFrame:
    """The rows of :func:`latest_per_key` in stored types, all columns or only those named.

    Cells are typed, and columns left out, before the rows of a key are brought
    together: typed cells take about half the room of their texts.

    Each task first finds the latest of its own rows per key, for which it sorts
    all that it reads.  With ``few_copies``, when no key has very many rows, the
    rows go to their key's task at once and are sorted only there, in small parts.
    """
    rest = [c for c in columns or spec.columns if c != spec.key]
    cells = valid.select("record_key", "unit_seq", "sheet_index", "row_no",
                         *[parse_typed(F.col(c), spec.stored_types[c]).alias(c) for c in rest])
    cells = cells.repartition("record_key") if few_copies else cells
    newest = F.max(F.struct("unit_seq", "sheet_index", "row_no", *rest))
    return cells.groupBy("record_key").agg(newest.alias("_v")).select(
        *[(F.col("record_key") if c == spec.key else F.col(f"_v.{c}")).alias(c) for c in columns or spec.columns])


def typed(df: DataFrame, spec: DatasetSpec, keep=()) -> DataFrame:
    """Cast the read columns to the stored types; bad text becomes null."""
    return df.select(
        *keep, *[parse_typed(F.col(c), spec.stored_types[c]).alias(c) for c in spec.columns]
    )


def read_typed(df: DataFrame, spec: DatasetSpec) -> list[Column]:
    """The columns in their read types (numbers parsed, everything else text)."""
    return [parse_typed(F.col(c), spec.read_types[c]).alias(c) for c in spec.columns]


def rejected_rows(bound: DataFrame, surv: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Rows the load rejects, in read types, with their reason and JSON record.

    Strict policy: every row failing the key rule.  Dedup-first: the surviving
    row of the null-key group, at most one per unit.
    """
    if spec.dedup_first:
        src = surv.filter(F.col("rejected"))
    else:
        src = bound.filter(key_rejected(spec))
    reason = F.lit(spec.rejection_reason)
    return src.select(
        "unit", "file_id", "sheet_index", "row_no", *read_typed(src, spec)
    ).select(
        F.lit(spec.name).alias("dataset"), "unit", "file_id", "sheet_index", "row_no",
        reason.alias("rejection_reason"),
        F.to_json(F.struct(*spec.columns, reason.alias("rejection_reason"))).alias("record"),
        *spec.columns,
    )


def unit_counts(units: DataFrame, surv: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Per unit: rows read, rejected, dropped as duplicates and loaded, and the most rows that a valid key has.

    rows_read = rows_rejected + duplicates_dropped + rows_loaded.
    """
    rej = F.col("rejected")
    by_number = surv.groupBy("unit_seq").agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.when(rej, F.col("copies"))).alias("_rejected_rows"),
        F.count(F.when(rej, F.lit(1))).alias("_rejected_groups"),
        F.count(F.when(~rej, F.lit(1))).alias("rows_loaded"),
        F.max(F.when(~rej, F.col("copies"))).alias("most_copies"),
    )
    sums = [F.sum(c).alias(c) for c in ("rows_read", "_rejected_rows", "_rejected_groups", "rows_loaded")]
    agg = join_manifest(by_number, units.select("unit_seq", "unit"), "unit_seq").groupBy("unit").agg(
        *sums, F.max("most_copies").alias("most_copies"))
    rejected = F.col("_rejected_groups") if spec.dedup_first else F.coalesce(F.col("_rejected_rows"), F.lit(0))
    counted = units.select("unit", "file_id").join(agg, "unit", "left").select(
        "unit", "file_id",
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(rejected, F.lit(0)).cast("bigint").alias("rows_rejected"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"), "most_copies",
    )
    return counted.withColumn(
        "duplicates_dropped", F.col("rows_read") - F.col("rows_rejected") - F.col("rows_loaded")
    )


def merge_actions(loaded: DataFrame, existing_keys: DataFrame | None = None) -> DataFrame:
    """Per unit and loaded key: 'insert' when the key was not yet in the table, else 'update'.

    A key is new for the first unit that loads it, unless ``existing_keys``
    (a one-column DataFrame ``record_key`` of the table before the run) holds it.
    """
    first = loaded.groupBy("record_key").agg(F.min("unit_seq").alias("_first"))
    acted = loaded.join(first, "record_key")
    is_new = F.col("unit_seq") == F.col("_first")
    if existing_keys is not None:
        known = existing_keys.select("record_key").distinct().withColumn("_known", F.lit(True))
        acted = acted.join(known, "record_key", "left")
        is_new = is_new & F.col("_known").isNull()
    return acted.select(
        "unit", "unit_seq", "file_id", "record_key",
        F.when(is_new, F.lit("insert")).otherwise(F.lit("update")).alias("action"),
    )


def inserted_keys(keys: DataFrame, existing_keys: DataFrame | None = None, units: DataFrame | None = None) -> DataFrame:
    """Per unit, how many of the keys it loads were not yet in the table (``keys_inserted``).

    Counts what :func:`merge_actions` lists; ``keys`` has a row per unit and key, and rejected ones are not counted.
    The numbered ``units``, if given, save a look through the keys for the units' names.
    """
    # A number alone is compared in place; with the unit's name beside it, all keys would be sorted.
    first = keys.groupBy("record_key").agg(F.min("unit_seq").alias("unit_seq"), F.bool_or("rejected").alias("rejected"))
    if existing_keys is not None:
        first = first.join(existing_keys.select("record_key"), "record_key", "left_anti")
    names = (keys if units is None else units).select("unit_seq", "unit").distinct()
    inserted = first.groupBy("unit_seq").agg(F.count_if(~F.col("rejected")).alias("keys_inserted")).filter("keys_inserted > 0")
    return join_manifest(inserted, names, "unit_seq").select("unit", "keys_inserted")


def partition_moves(loaded: DataFrame, spec: DatasetSpec, existing: DataFrame | None = None) -> DataFrame:
    """Upserts that move an existing key to another partition value.

    ``existing`` (optional) holds the table before the run as
    (record_key, <partition column typed>).  Each loaded version of a key is
    compared with the version before it; null and a date differ, two nulls do
    not.  A key's versions number at most the units that carry it, so the
    per-key window stays small even for a hot key.
    """
    part = spec.partition_by
    versions = loaded.select(
        "record_key", "unit_seq", "file_id",
        parse_typed(F.col(part), spec.stored_types[part]).alias("_new"), F.lit(True).alias("_v"),
    )
    if existing is not None:
        before = existing.select(
            "record_key", F.lit(-1).cast("bigint").alias("unit_seq"),
            F.lit(None).cast("bigint").alias("file_id"), F.col(part).alias("_new"), F.lit(True).alias("_v"),
        )
        versions = before.unionByName(versions)
    w = Window.partitionBy("record_key").orderBy("unit_seq")
    staged = versions.withColumn("_old", F.lag("_new").over(w)).withColumn("_had", F.lag("_v").over(w))
    return staged.filter(F.col("_had") & ~F.col("_old").eqNullSafe(F.col("_new"))).select(
        F.lit(spec.name).alias("dataset"), "record_key", "file_id",
        F.col("_old").alias(f"old_{part}"), F.col("_new").alias(f"new_{part}"),
    )
