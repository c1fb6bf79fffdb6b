"""Dataset contracts: the columns, key and rules of each curated table.

A :class:`DatasetSpec` holds everything the generic operators need to gate,
validate, deduplicate, type and store one dataset, so a new dataset needs a new
spec, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class DatasetSpec:
    """How one dataset is recognised, read, validated and stored.

    name:          curated table name.
    route:         folder marker searched (case-sensitively) in an object key.
    rows_table:    name of the cell-row table holding the dataset's data rows.
    columns:       required header names, in contract order.
    stored_types:  type of each column in the curated table.
    read_types:    type of each column as the rows are read, before any other
                   cast; rejected rows are written in these types.
    key:           upsert key.
    partition_by:  partition column of the curated table, or None.
    dedup_first:   True to keep the last row per key before rejecting null keys
                   (all null keys then collapse into one reject); False to reject
                   first and keep every rejected row.
    reject_empty:  True to reject the empty-string key as well as null.
    reject_folder: folder name of the dataset under the rejected zone.
    load_formats:  formats of the files that the dataset's load takes, or None for all.
    """

    name: str
    route: str
    rows_table: str
    columns: tuple[str, ...]
    stored_types: dict = field(hash=False, compare=False)
    read_types: dict = field(hash=False, compare=False)
    key: str = ""
    partition_by: str | None = None
    dedup_first: bool = True
    reject_empty: bool = False
    reject_folder: str = ""
    load_formats: tuple[str, ...] | None = None

    @property
    def rejection_reason(self) -> str:
        return f"{self.key} is null"

    def with_policy(self, *, dedup_first: bool, reject_empty: bool) -> "DatasetSpec":
        """The same dataset under another validation policy."""
        return replace(self, dedup_first=dedup_first, reject_empty=reject_empty)


# Required header names of each dataset, in contract order.
PRODUCT_COLUMNS = ("product_id", "department_id", "department", "product_name")
ORDER_COLUMNS = ("order_num", "order_id", "user_id", "order_timestamp", "total_amount", "date")
ORDER_ITEM_COLUMNS = (
    "id", "order_id", "user_id", "days_since_prior_order", "product_id",
    "add_to_cart_order", "reordered", "order_timestamp", "date",
)

# Column types: "string", "int", "double", "double_nan_null" (NaN becomes
# null), "timestamp" (ISO date-time text read as UTC) and "date" (exact
# yyyy-MM-dd).
PRODUCTS = DatasetSpec(
    name="products",
    route="/products/",
    rows_table="product_rows",
    columns=PRODUCT_COLUMNS,
    stored_types={c: "string" for c in PRODUCT_COLUMNS},
    read_types={c: "string" for c in PRODUCT_COLUMNS},
    key="product_id",
    partition_by=None,
    dedup_first=False,
    reject_empty=True,
    reject_folder="products",
    load_formats=("csv",),
)

ORDERS = DatasetSpec(
    name="orders",
    route="/orders/",
    rows_table="order_rows",
    columns=ORDER_COLUMNS,
    stored_types={
        "order_num": "int", "order_id": "string", "user_id": "string",
        "order_timestamp": "timestamp", "total_amount": "double", "date": "date",
    },
    read_types={
        "order_num": "int", "order_id": "string", "user_id": "string",
        "order_timestamp": "string", "total_amount": "double", "date": "string",
    },
    key="order_id",
    partition_by="date",
    dedup_first=True,
    reject_empty=False,
    reject_folder="orders",
)

ORDER_ITEMS = DatasetSpec(
    name="order_items",
    route="/order-items/",
    rows_table="order_item_rows",
    columns=ORDER_ITEM_COLUMNS,
    stored_types={
        "id": "string", "order_id": "string", "user_id": "string",
        "days_since_prior_order": "double_nan_null", "product_id": "string",
        "add_to_cart_order": "int", "reordered": "int",
        "order_timestamp": "timestamp", "date": "date",
    },
    read_types={
        "id": "string", "order_id": "string", "user_id": "string",
        "days_since_prior_order": "string", "product_id": "string",
        "add_to_cart_order": "int", "reordered": "int",
        "order_timestamp": "string", "date": "string",
    },
    key="id",
    partition_by="date",
    dedup_first=True,
    reject_empty=False,
    reject_folder="order-items",
)

# Routing order matters: the first marker contained in a key wins.
ALL_SPECS = (PRODUCTS, ORDERS, ORDER_ITEMS)
SPECS_BY_NAME = {s.name: s for s in ALL_SPECS}


def spec_for(name: str) -> DatasetSpec:
    return SPECS_BY_NAME[name]
