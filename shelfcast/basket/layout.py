"""Primary keys, foreign keys and the reader type for the six basket tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.sources.schemas import (
    AISLES,
    BASKET_PRODUCTS,
    DEPARTMENTS,
    ORDERS,
    PRIOR_LINES,
    TRAIN_LINES,
)

# A reader that returns a basket table by name.
BasketTables = Callable[[str], DataFrame]

LINE_TABLES = (PRIOR_LINES, TRAIN_LINES)
LINE_KEY_COLUMNS = ("order_id", "product_id")
PRIMARY_KEYS = {
    DEPARTMENTS: ("department_id",),
    AISLES: ("aisle_id",),
    BASKET_PRODUCTS: ("product_id",),
    ORDERS: ("order_id",),
    **dict.fromkeys(LINE_TABLES, LINE_KEY_COLUMNS),
}
# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    BASKET_PRODUCTS: {"aisle_id": AISLES, "department_id": DEPARTMENTS},
    **dict.fromkeys(LINE_TABLES, {"order_id": ORDERS, "product_id": BASKET_PRODUCTS}),
}
# Null for a shopper's first order, which has no prior order; all other columns are required.
OPTIONAL_COLUMN = "days_since_prior_order"
