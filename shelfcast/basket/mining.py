"""What is bought together: frequent sets of product names, and rules between two names."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.basket.layout import BasketTables
from shelfcast.basket.transactions import build_item_lookup, transactions
from shelfcast.functions.exact import ratio_half_even, as_wide_integer
from shelfcast.operators.checks import count_violations
from shelfcast.operators.itemsets import find_frequent_itemsets
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.reshape import explode_records
from shelfcast.session import materialize_parquet

_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class RuleThresholds:
    """Minimum thresholds for an association rule, applied to the exact metrics before rounding."""

    min_support: float = 0.005
    min_confidence: float = 0.15
    min_lift: float = 1.0


def mine_itemsets(
    baskets: BasketTables, min_support: float = 0.005, min_count: int = 10
) -> DataFrame:
    """Return product-name itemsets of any size that meet both ``min_support`` and ``min_count``."""
    itemsets, transaction_count = _mine(baskets, min_support, min_count)
    exploded_df = itemsets.select("*", F.explode("items").alias("item"))
    return (
        lookup_join(exploded_df, build_item_lookup(baskets), ["item"])
        .groupBy("items", "transactions")
        .agg(F.sort_array(F.collect_list("product_name")).alias("names"))
        .select(
            F.col("names").alias("items"),
            F.size("names").alias("set_size"),
            "transactions",
            F.try_divide("transactions", F.lit(transaction_count)).alias("support"),
        )
    )


def rules(
    baskets: BasketTables, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine association rules A -> B with support, confidence, lift, leverage and conviction."""
    itemsets, transaction_count = _mine(baskets, thresholds.min_support, max_size=2)
    first_item = F.get("items", 0)
    second_item = F.get("items", 1)
    item_counts = itemsets.filter(F.size("items") == 1).select(
        first_item.alias("item"), "transactions"
    )
    item_counts = item_counts.join(build_item_lookup(baskets), "item")
    directed_pairs = explode_records(
        [{"a": first_item, "b": second_item}, {"a": second_item, "b": first_item}]
    )
    candidates = (
        itemsets.filter(F.size("items") == 2)
        .select(directed_pairs, F.col("transactions").alias("with_both"))
        .join(item_counts.toDF("a", "with_a", "antecedent_product"), "a")
        .join(item_counts.toDF("b", "with_b", "consequent_product"), "b")
    )

    n = as_wide_integer(F.lit(transaction_count))
    n_ab, n_a, n_b = (
        as_wide_integer(F.col(name)) for name in ("with_both", "with_a", "with_b")
    )
    metric_ratios = {
        "support": (n_ab, n),
        "confidence": (n_ab, n_a),
        "lift": (n_ab * n, n_a * n_b),
        "leverage": (n_ab * n - n_a * n_b, n * n),
        "conviction": ((n - n_b) * n_a, (n_a - n_ab) * n),
    }
    return candidates.filter(
        _meets_threshold(*metric_ratios["confidence"], thresholds.min_confidence)
        & _meets_threshold(*metric_ratios["lift"], thresholds.min_lift)
    ).select(
        "antecedent_product",
        "consequent_product",
        *(
            ratio_half_even(*ratio, _DECIMAL_PLACES).alias(name)
            for name, ratio in metric_ratios.items()
        ),
        n.cast("bigint").alias("n_transactions"),
    )


def violations(rules_df: DataFrame) -> DataFrame:
    """Return one row counting rules with out-of-range metrics or the same product on both sides."""
    return count_violations(
        rules_df,
        {
            "support_range": F.expr("(support BETWEEN 0 AND 1) IS NOT TRUE"),
            "confidence_range": F.expr("(confidence BETWEEN 0 AND 1) IS NOT TRUE"),
            "lift_not_positive": F.expr("(lift > 0) IS NOT TRUE"),
            "same_product": F.expr("antecedent_product <=> consequent_product"),
        },
    )


def _mine(
    baskets: BasketTables,
    min_support: float,
    min_count: int = 1,
    max_size: int | None = None,
) -> tuple[DataFrame, int]:
    transactions_df = materialize_parquet(transactions(baskets))
    transaction_count = transactions_df.count()
    min_support_count = max(
        min_count, ceil(Fraction(str(min_support)) * transaction_count)
    )
    return (
        find_frequent_itemsets(transactions_df, min_support_count, max_size),
        transaction_count,
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: float
) -> Column:
    min_ratio = Fraction(str(threshold))
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator
