"""Basket analysis queries. Queries that publish a table write it to ``output``, if provided."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfcast.basket import (
    audit,
    behaviour,
    jobs,
    mining,
    rule_lists,
    summaries,
    transactions,
)
from shelfcast.basket.tables import load_baskets, load_behaviour, load_rules
from shelfcast.operators.checks import build_check_report, summarise_checks
from shelfcast.sources.warehouse import Warehouse


def basket_quality_report(
    spark: SparkSession,
    folder: str,
    *,
    expected_rows: Mapping[str, int] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report basket table row counts, duplicate keys, nulls, orphans and out-of-range values."""
    baskets = load_baskets(spark, folder)
    return jobs.audit_baskets(
        baskets, Warehouse.at(spark, output), expected_rows
    ).reported()


def basket_quality_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the basket checks passed and failed."""
    return summarise_checks(audit.build_quality_report(load_baskets(spark, folder)))


def product_reorder_behavior(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish each product's purchases, reorder rate, shoppers, cart position, rank and signal."""
    baskets = load_baskets(spark, folder)
    return jobs.publish_behaviour(baskets, Warehouse.at(spark, output)).reported()


def reorder_signal_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product count and mean reorder rate per reorder signal."""
    return summaries.aggregate_by_signal(load_behaviour(spark, folder))


def department_signals(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish each department's reorder signal, aggregated from its product metrics."""
    product_metrics = load_behaviour(spark, folder, ranked=True)
    return jobs.publish_department_signals(
        product_metrics, Warehouse.at(spark, output)
    ).reported()


def aisle_department_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count products, purchases and reorders per department and per aisle, ranked by purchases."""
    return summaries.aggregate_by_department_and_aisle(load_behaviour(spark, folder))


def basket_leaderboards(
    spark: SparkSession, folder: str, *, count: int = 20, min_purchases: int = 1_000
) -> DataFrame:
    """Return the top products by purchases and, subject to a purchase minimum, by reorder rate."""
    return summaries.build_leaderboards(
        load_behaviour(spark, folder), count, min_purchases
    )


def basket_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return product, shopper, order and rule counts and the reorder rate in one row."""
    return summaries.compute_kpis(
        load_baskets(spark, folder), load_rules(spark, folder)
    )


def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct shoppers per product, aisle and department."""
    return behaviour.estimate_reach(load_baskets(spark, folder))


def basket_core_transactions(
    spark: SparkSession,
    folder: str,
    *,
    top_products: int = 300,
    top_shoppers: int = 20_000,
) -> DataFrame:
    """Build an exploratory sample of the most active shoppers' orders, filtered to best sellers."""
    baskets = load_baskets(spark, folder)
    product_metrics = load_behaviour(spark, folder)
    return transactions.build_core_sample(
        baskets, product_metrics, top_products, top_shoppers
    )


def best_seller_coverage(
    spark: SparkSession, folder: str, *, count: int = 10
) -> DataFrame:
    """Count the prior orders that a stockout of any top-selling product could affect."""
    baskets = load_baskets(spark, folder)
    product_metrics = load_behaviour(spark, folder)
    return transactions.compute_best_seller_coverage(baskets, product_metrics, count)


def frequent_itemsets(
    spark: SparkSession, folder: str, *, min_support: float = 0.005, min_count: int = 10
) -> DataFrame:
    """Mine frequent product-name itemsets of any size from prior orders."""
    return mining.mine_itemsets(load_baskets(spark, folder), min_support, min_count)


def market_basket_rules(
    spark: SparkSession,
    folder: str,
    *,
    min_support: float = mining.RuleThresholds.min_support,
    min_confidence: float = mining.RuleThresholds.min_confidence,
    min_lift: float = mining.RuleThresholds.min_lift,
    output: str | None = None,
) -> DataFrame:
    """Mine and publish "bought together" rules from all prior orders."""
    thresholds = mining.RuleThresholds(min_support, min_confidence, min_lift)
    baskets = load_baskets(spark, folder)
    return jobs.publish_rules(
        baskets, Warehouse.at(spark, output), thresholds
    ).reported()


def basket_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check that rules have valid support, confidence and lift, and link two different products."""
    return build_check_report(mining.violations(load_rules(spark, folder)))


def product_affinity(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish the top 2,000 rules by support, with a product id for each product name."""
    rules = load_rules(spark, folder)
    baskets = load_baskets(spark, folder)
    return jobs.publish_affinity(rules, baskets, Warehouse.at(spark, output)).reported()


def strong_basket_rules(
    spark: SparkSession, folder: str, *, count: int = 50, min_lift: float = 1.5
) -> DataFrame:
    """Return the top association rules by lift, subject to a minimum lift."""
    return rule_lists.strongest(load_rules(spark, folder), count, min_lift)


def product_associations(
    spark: SparkSession, folder: str, *, name: str | None = None
) -> DataFrame:
    """Return the top ten associated products by lift for each product name (case-insensitive)."""
    return rule_lists.get_top_associations(load_rules(spark, folder), name)
