"""Purchase, reorder and distinct-shopper metrics for basket products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.basket.layout import LINE_TABLES, BasketTables
from shelfcast.functions import exact
from shelfcast.functions.bands import level
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ranking import with_rank
from shelfcast.operators.reshape import union_by_name, explode_records
from shelfcast.sources.schemas import AISLES, BASKET_PRODUCTS, DEPARTMENTS, ORDERS

_REACH_LEVELS = ("product", "aisle", "department")


def build_product_catalog(baskets: BasketTables) -> DataFrame:
    """Join products to their aisle and department names, dropping unmatched products."""
    return (
        baskets(BASKET_PRODUCTS)
        .join(baskets(AISLES), "aisle_id")
        .join(baskets(DEPARTMENTS), "department_id")
    )


def get_purchases(baskets: BasketTables) -> DataFrame:
    """Return order lines with their ``user_id``, deduplicated per table and excluding orphans."""
    order_lines = union_by_name(baskets(table).distinct() for table in LINE_TABLES)
    order_users = baskets(ORDERS).select("order_id", "user_id").distinct()
    return lookup_join(order_lines, order_users, ["order_id"])


def compute_product_metrics(baskets: BasketTables) -> DataFrame:
    """Compute purchases, reorders, shoppers, cart position and reorder signal per catalog product.

    Order lines are aggregated before names are joined to avoid shuffling string columns with them.
    """
    is_reordered = F.col("reordered") == 1
    metrics = (
        get_purchases(baskets)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("purchase_count"),
            F.count_if(is_reordered).alias("reorder_count"),
            exact.percent_matching(is_reordered).alias("reorder_rate_pct"),
            F.count_distinct("user_id").alias("unique_users"),
            exact.mean("add_to_cart_order", 2).alias("avg_cart_position"),
        )
    )
    catalog = build_product_catalog(baskets).select(
        "product_id", "product_name", "aisle", "department"
    )
    signal = level(F.col("reorder_rate_pct"), high_from=60, medium_from=35)
    return catalog.join(metrics, "product_id").withColumn("reorder_signal", signal)


def with_popularity_rank(product_metrics: DataFrame) -> DataFrame:
    """Rank the output of ``compute_product_metrics`` by purchase count; ties share a rank."""
    sort_order = [F.desc("purchase_count"), "product_id"]
    return with_rank(
        product_metrics, sort_order, ["purchase_count"], "popularity_rank"
    ).select(
        *product_metrics.drop("reorder_signal").columns,
        "popularity_rank",
        "reorder_signal",
    )


def estimate_reach(baskets: BasketTables, lg_config_k: int = 14) -> DataFrame:
    """Count purchases and estimate distinct shoppers per product, aisle and department.

    Builds one HyperLogLog sketch per product and merges them for aisles and departments. The
    default sketch size has a standard error of 0.8%.
    """
    sketches = (
        get_purchases(baskets)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"),
        )
    )
    levels = explode_records(
        {"level": name, "entity_id": F.col(f"{name}_id")} for name in _REACH_LEVELS
    )
    return (
        sketches.join(build_product_catalog(baskets), "product_id")
        .select(levels, "lines", "sketch")
        .groupBy("level", "entity_id")
        .agg(
            F.sum("lines").alias("purchase_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("shoppers"),
        )
    )
