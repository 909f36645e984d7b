"""Top-N rankings and lookups over mined association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ranking import SortOrder, top_n, top_n_per_group

RULE_SIDE_COLUMNS = ("antecedent_product", "consequent_product")
RULE_METRICS = ("support", "confidence", "lift")


def order_by_lift() -> SortOrder:
    """Return a descending sort order on lift, breaking ties by antecedent and consequent."""
    return [F.desc("lift"), *RULE_SIDE_COLUMNS]


def strongest(rules: DataFrame, count: int = 50, min_lift: float = 1.5) -> DataFrame:
    """Return the top ``count`` rules by lift, excluding those below ``min_lift``."""
    filtered_rules = rules.filter(F.col("lift") >= min_lift).select(
        *RULE_SIDE_COLUMNS, *RULE_METRICS
    )
    return top_n(filtered_rules, order_by_lift(), count)


def affinity(rules: DataFrame, item_lookup: DataFrame, count: int = 2_000) -> DataFrame:
    """Return the top ``count`` rules by support, with product ids from ``build_item_lookup``."""
    top_rules = _with_product_ids(
        rules.orderBy(F.desc("support"), *RULE_SIDE_COLUMNS).limit(count), item_lookup
    )
    return top_rules.select(
        *(name for side in RULE_SIDE_COLUMNS for name in (f"{side}_id", side)),
        *RULE_METRICS,
    )


def enrich_rules(
    rules: DataFrame,
    item_lookup: DataFrame,
    product_metrics: DataFrame,
    department_signals: DataFrame,
) -> DataFrame:
    """Add product ids and the consequent's reorder metrics (null if never purchased) to rules."""
    consequents = product_metrics.join(department_signals, "department").select(
        F.col("product_id").alias("consequent_product_id"),
        F.col("department").alias("consequent_department"),
        F.col("reorder_rate_pct").alias("consequent_reorder_rate_pct"),
        "dept_reorder_signal",
    )
    enriched_rules = _with_product_ids(rules, item_lookup).join(
        consequents, "consequent_product_id", "left"
    )
    id_columns = (f"{side}_id" for side in RULE_SIDE_COLUMNS)
    return enriched_rules.select(
        *RULE_SIDE_COLUMNS,
        *id_columns,
        *RULE_METRICS,
        "n_transactions",
        *consequents.columns[1:],
    )


def get_top_associations(
    rules: DataFrame, product_name: str | None = None, count: int = 10
) -> DataFrame:
    """Return the top consequents by lift per antecedent, or for ``product_name``, ignoring case."""
    keyed_rules = rules.withColumn("lookup_name", F.lower("antecedent_product"))
    if product_name is not None:
        keyed_rules = keyed_rules.filter(
            F.col("lookup_name") == F.lower(F.lit(product_name))
        )
    sort_order = [F.desc("lift"), "consequent_product", "antecedent_product"]
    return top_n_per_group(keyed_rules, ["lookup_name"], sort_order, count).select(
        "lookup_name",
        "position",
        F.col("consequent_product").alias("associated_product"),
        "confidence",
        "lift",
        "support",
    )


def _with_product_ids(rules: DataFrame, item_lookup: DataFrame) -> DataFrame:
    for side in RULE_SIDE_COLUMNS:
        product_ids = item_lookup.select(
            F.col("product_name").alias(side), F.col("item").alias(f"{side}_id")
        )
        rules = rules.join(product_ids, side)
    return rules
