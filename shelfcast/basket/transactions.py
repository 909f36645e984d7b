"""Build transactions (sets of product names) from prior orders.

Several product ids may share a name. Each name is encoded as its highest product id, ``item``,
so that only integers are shuffled with the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.basket.layout import BasketTables
from shelfcast.functions import exact
from shelfcast.operators.joins import flag_existing_keys, lookup_join
from shelfcast.sources.schemas import BASKET_PRODUCTS, ORDERS, PRIOR_LINES


def build_item_lookup(baskets: BasketTables) -> DataFrame:
    """Map each distinct ``product_name`` to its ``item`` id."""
    named_products = baskets(BASKET_PRODUCTS).dropna(subset="product_name")
    return named_products.groupBy("product_name").agg(F.max("product_id").alias("item"))


def prior_orders(baskets: BasketTables) -> DataFrame:
    """Return the deduplicated orders in the ``prior`` evaluation set, with their ``user_id``."""
    prior_df = baskets(ORDERS).filter("eval_set = 'prior'")
    return prior_df.select("order_id", "user_id").dropDuplicates(["order_id"])


def transactions(baskets: BasketTables) -> DataFrame:
    """Return the sorted ``items`` of each prior order that has at least two named products.

    Each set is bounded by the catalog size, and duplicate lines are merged before the shuffle.
    """
    product_items = baskets(BASKET_PRODUCTS).join(
        build_item_lookup(baskets), "product_name"
    )
    return (
        baskets(PRIOR_LINES)
        .join(product_items.select("product_id", "item"), "product_id")
        .groupBy("order_id")
        .agg(
            F.sort_array(F.collect_set("item")).alias("items"),
            (F.min("product_id") < F.max("product_id")).alias("several_lines"),
        )
        .filter("several_lines")
        .join(prior_orders(baskets), "order_id")
        .select("items")
    )


def build_core_sample(
    baskets: BasketTables,
    product_metrics: DataFrame,
    top_products: int = 300,
    top_shoppers: int = 20_000,
) -> DataFrame:
    """Return the most active shoppers' orders, filtered to the best-selling product names.

    This is a small extract for exploratory analysis; rules and itemsets are mined from all orders.
    """
    orders = prior_orders(baskets)
    ranked_shoppers = (
        orders.groupBy("user_id").count().orderBy(F.desc("count"), "user_id")
    )
    core_orders = orders.join(
        ranked_shoppers.limit(top_shoppers), "user_id", "left_semi"
    )
    order_lines = lookup_join(
        baskets(PRIOR_LINES).distinct(), core_orders, ["order_id"]
    )
    return (
        lookup_join(
            order_lines,
            _get_best_seller_ids(baskets, product_metrics, top_products),
            ["product_id"],
        )
        .groupBy("order_id", "user_id")
        .agg(
            F.count("*").alias("kept_lines"),
            F.sort_array(F.collect_set("product_name")).alias("items"),
        )
        .filter("kept_lines >= 2")
    )


def compute_best_seller_coverage(
    baskets: BasketTables, product_metrics: DataFrame, count: int = 10
) -> DataFrame:
    """Return the count and percentage of prior orders containing a best seller, matched by name."""
    best_seller_lines = lookup_join(
        baskets(PRIOR_LINES),
        _get_best_seller_ids(baskets, product_metrics, count),
        ["product_id"],
    )
    return flag_existing_keys(
        prior_orders(baskets), best_seller_lines, "order_id", "covered"
    ).agg(
        F.count("*").alias("prior_orders"),
        F.count_if("covered").alias("covered_orders"),
        exact.percent_matching("covered").alias("covered_pct"),
    )


def _get_best_seller_ids(
    baskets: BasketTables, product_metrics: DataFrame, count: int
) -> DataFrame:
    """Return all catalog products whose name matches one of the top ``count`` best sellers."""
    best_sellers = product_metrics.orderBy(
        F.desc("purchase_count"), "product_id"
    ).limit(count)
    return baskets(BASKET_PRODUCTS).join(best_sellers, "product_name", "left_semi")
