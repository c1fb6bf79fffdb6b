"""Rows in and out of Arrow batches, for tasks that read a sorted partition as a stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BATCH = 1000
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of columns written as `name type, name type`."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """All rows as tuples; only one batch is in memory at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterable[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the given rows."""
    schema = arrow_schema(columns)
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == ROWS_PER_BATCH:
            yield _batch(waiting, schema)
            waiting = []
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


#: Turns of a conversation in order; of equal turn numbers, by role, then text.
TURN_ORDER = ("turn", "role", "opening", "content")


def with_turn_order(turns: DataFrame) -> DataFrame:
    """The turns that belong to a conversation, null roles and texts empty, with short columns that order and identify them.

    `opening` is the text's start and `content` a digest of role and text, so
    turns can be ordered and compared without moving their texts.
    """
    filled = turns.filter("conv_id is not null").select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    return filled.withColumns({"opening": F.substring("text", 1, 32), "content": _digest(F.col("role"), F.col("text"))})


def _digest(role: Column, text: Column) -> Column:
    """128 bits that tell turns apart; the length keeps role and text from running into each other."""
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
