"""Store and product dimensions, built from each entity's latest complete report.

The latest complete report for a store or product is also the latest for its day, so it is always
a fact row. The dimensions therefore need no per-day deduplication, only one small aggregation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import flag_existing_keys, lookup_join, with_group_size
from shelfcast.operators.latest import latest_per_key
from shelfcast.session import materialize
from shelfcast.sources.schemas import CATEGORY_HIERARCHY, STORE_PRODUCT_KEY
from shelfcast.star.facts import complete_reports, with_lineage

STORE_COLUMNS = ("store_id", "city_id")
PRODUCT_COLUMNS = ("product_id", *CATEGORY_HIERARCHY)


class Dimensions(NamedTuple):
    """The store and product dimensions, used as reference data to validate forms and questions."""

    stores: DataFrame
    products: DataFrame

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``known_store`` and ``known_product`` flags for IDs found in the dimensions."""
        flagged_df = flag_existing_keys(df, self.stores, "store_id", "known_store")
        return flag_existing_keys(
            flagged_df, self.products, "product_id", "known_product"
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the store's city and the product's category hierarchy, null for unknown IDs."""
        with_city_df = lookup_join(df, self.stores, ["store_id"], "left")
        return lookup_join(with_city_df, self.products, ["product_id"], "left")


def build_store_dimension(reports: DataFrame) -> DataFrame:
    """Return the latest city for each store, with the source report's lineage columns."""
    return _build_dimension(reports, *STORE_COLUMNS)


def build_product_dimension(reports: DataFrame) -> DataFrame:
    """Return each product's latest category path, taken from a single report, with lineage."""
    return _build_dimension(reports, *PRODUCT_COLUMNS)


def build_dimensions(reports: DataFrame) -> Dimensions:
    """Build the store and product dimensions, with lineage, in a single scan of the reports."""
    attribute_columns = ("city_id", *CATEGORY_HIERARCHY, "record_id")
    latest_attributes = (
        F.max_by(name, "record_id").alias(name) for name in attribute_columns
    )
    entities = materialize(
        complete_reports(reports)
        .groupingSets([[name] for name in STORE_PRODUCT_KEY], *STORE_PRODUCT_KEY)
        .agg(*latest_attributes)
    )
    return Dimensions(
        with_lineage(
            entities.filter("store_id IS NOT NULL").select(*STORE_COLUMNS, "record_id")
        ),
        with_lineage(
            entities.filter("product_id IS NOT NULL").select(
                *PRODUCT_COLUMNS, "record_id"
            )
        ),
    )


def with_stores_in_city(stores: DataFrame) -> DataFrame:
    """Add ``stores_in_city``, the store count per city, to the store dimension."""
    return with_group_size(stores, "city_id", "stores_in_city")


def _build_dimension(
    reports: DataFrame, key_column: str, *attribute_columns: str
) -> DataFrame:
    attributes_df = complete_reports(reports).select(
        key_column, *attribute_columns, "record_id"
    )
    return with_lineage(latest_per_key(attributes_df, [key_column], "record_id"))
