"""Expressions over object keys: dataset routing, reader choice, zone paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockyard.specs import ALL_SPECS, DatasetSpec


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_dataset(key, specs: tuple[DatasetSpec, ...] = ALL_SPECS) -> Column:
    """Name of the first dataset whose folder marker the key contains, else null.

    The match is a case-sensitive substring test anywhere in the key, so
    'raw/orders/products/x.csv' is a products file and 'raw/Orders/x' is none.
    """
    key = _col(key)
    expr = None
    for spec in specs:
        cond = key.contains(spec.route)
        expr = F.when(cond, F.lit(spec.name)) if expr is None else expr.when(cond, F.lit(spec.name))
    return expr


def file_format(key) -> Column:
    """Reader chosen from the case-sensitive suffix: 'csv', 'xlsx' or null."""
    key = _col(key)
    return F.when(key.endswith(".csv"), F.lit("csv")).when(key.endswith(".xlsx"), F.lit("xlsx"))


def required_columns(dataset, specs: tuple[DatasetSpec, ...] = ALL_SPECS) -> Column:
    """The dataset's required header names as array<string> (null for no dataset)."""
    dataset = _col(dataset)
    expr = None
    for spec in specs:
        arr = F.array(*[F.lit(c) for c in spec.columns])
        cond = dataset == F.lit(spec.name)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def basename(key) -> Column:
    """The last '/'-separated segment of a key."""
    return F.substring_index(_col(key), "/", -1)


def lower_all(cells) -> Column:
    """Lower-case each header cell without trimming; null cells stay null."""
    return F.transform(_col(cells), lambda x: F.lower(x))
