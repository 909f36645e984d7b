"""Aggregations and top-N rankings of product reorder metrics, plus overall basket KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.basket.layout import BasketTables
from shelfcast.functions import exact
from shelfcast.functions.bands import level
from shelfcast.functions.text import concat_ordered
from shelfcast.operators.ranking import top_n, top_n_per_group
from shelfcast.operators.reshape import cross_join_summaries, explode_records
from shelfcast.sources.schemas import BASKET_PRODUCTS, ORDERS, PRIOR_LINES

_MAX_EXAMPLE_RANK = 3


def compute_kpis(baskets: BasketTables, rules: DataFrame) -> DataFrame:
    """Return one row of product, shopper, order and rule counts and prior-order reorder rate."""
    reorder_rate = F.zeroifnull(exact.percent_matching(F.col("reordered") == 1))
    return cross_join_summaries(
        baskets(BASKET_PRODUCTS).agg(F.count("*").alias("total_products")),
        baskets(ORDERS).agg(
            F.count_distinct("user_id").alias("total_users"),
            F.count_distinct("order_id").alias("total_orders"),
        ),
        baskets(PRIOR_LINES).distinct().agg(reorder_rate.alias("overall_reorder_rate")),
        rules.agg(F.count("*").alias("total_basket_rules")),
    )


def aggregate_by_signal(product_metrics: DataFrame) -> DataFrame:
    """Return the product count and mean reorder rate per reorder signal."""
    return product_metrics.groupBy("reorder_signal").agg(
        F.count("*").alias("product_count"),
        exact.rounded(_mean_reorder_rate(), 2).alias("avg_reorder_rate"),
    )


def department_signals(product_metrics: DataFrame) -> DataFrame:
    """Compute each department's reorder signal and list its products in the overall top three."""
    example_name = F.when(
        F.col("popularity_rank") <= _MAX_EXAMPLE_RANK, F.col("product_name")
    )
    examples = concat_ordered(example_name, ["popularity_rank", "product_id"], ", ")
    return product_metrics.groupBy("department").agg(
        F.count("*").alias("product_count"),
        exact.mean("purchase_count", 0).cast("bigint").alias("avg_purchases"),
        exact.rounded(_mean_reorder_rate(), 2).alias("avg_reorder_rate"),
        F.max("purchase_count").alias("max_purchases"),
        level(_mean_reorder_rate(), high_from=55, medium_from=35).alias(
            "dept_reorder_signal"
        ),
        examples.alias("top_products_example"),
    )


def get_top_departments(signals: DataFrame, count: int = 15) -> DataFrame:
    """Return the top ``count`` departments by mean reorder rate."""
    return top_n(signals, [F.desc("avg_reorder_rate"), "department"], count)


def aggregate_by_department_and_aisle(product_metrics: DataFrame) -> DataFrame:
    """Sum purchases and reorders per department and per aisle name, ranked within each level."""
    levels = explode_records(
        {"level": name, "name": F.col(name)} for name in ("department", "aisle")
    )
    totals = (
        product_metrics.select("*", levels)
        .groupBy("level", "name")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("purchase_count").alias("total_purchases"),
            F.sum("reorder_count").alias("total_reorders"),
            exact.rounded(_mean_reorder_rate(), 2).alias("avg_reorder_rate"),
        )
    )
    # Window partitions stay small: one row per aisle or department, regardless of order volume.
    level_window = Window.partitionBy("level").orderBy(
        F.desc("total_purchases"), "name"
    )
    return totals.withColumn("position", F.row_number().over(level_window))


def build_leaderboards(
    product_metrics: DataFrame, count: int = 20, min_purchases: int = 1_000
) -> DataFrame:
    """Return the top products by purchases and, subject to ``min_purchases``, by reorder rate."""
    purchase_count = F.col("purchase_count")
    scores = {
        "purchased": purchase_count,
        "reordered": F.when(purchase_count >= min_purchases, F.col("reorder_rate_pct")),
    }
    entries = product_metrics.select(
        "*",
        explode_records(
            {"board": board, "score": score} for board, score in scores.items()
        ),
    ).dropna(subset="score")
    return top_n_per_group(
        entries, ["board"], [F.desc("score"), "product_id"], count
    ).select(
        "board",
        "position",
        "product_id",
        "product_name",
        "department",
        "aisle",
        "purchase_count",
        "reorder_rate_pct",
        "reorder_signal",
    )


def _mean_reorder_rate() -> Column:
    """Return the exact, unweighted mean of the published product reorder rates."""
    return exact.safe_divide(
        F.sum(exact.as_decimal("reorder_rate_pct", 2)), F.count("*")
    )
