"""Retrieve the data that answers each question.

The top recommendation is precomputed for every selection strategy and subject. Questions are then
resolved with a single equi-join, so identical questions never repeat the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.assistant.reading import NAME_LOOKUP, OK
from shelfcast.basket.rule_lists import RULE_SIDE_COLUMNS, order_by_lift
from shelfcast.functions.bands import HIGH, first_match, level_order
from shelfcast.operators.joins import lookup_join, find_substring_matches
from shelfcast.operators.ranking import first_per_group, top_n_per_group
from shelfcast.session import materialize
from shelfcast.sources.schemas import DAILY_KEY, STORE_PRODUCT_KEY
from shelfcast.star.dimensions import Dimensions

ANSWERED = "answered"
NO_DATA = "no_data"
NOT_FOUND = "not_found"
# Topics that are answered by a single recommendation.
RECOMMENDATION_TOPICS = ("risk", "reason", "quantity", "detail")
RECOMMENDATION_COLUMNS = (
    *DAILY_KEY,
    "stockout_risk",
    "predicted_sales",
    "recommended_reorder_qty",
    "replenishment_priority",
)

_PAIR_LATEST = "pair latest"
_PRODUCT_HIGHEST_RISK = "product worst"
_PRODUCT_LARGEST_REORDER = "product largest"
_STORE_HIGHEST_RISK = "store worst"
_LARGEST_HIGH_RISK_REORDER = "largest at high risk"
_LARGEST_URGENT_REORDER = "largest urgent"


def needs_recommendation() -> Column:
    """Return a predicate for requests that pass the guardrails and need a single recommendation."""
    return (F.col("verdict") == OK) & F.col("topic").isin(*RECOMMENDATION_TOPICS)


def with_selected_recommendation(
    requests: DataFrame, recommendations: DataFrame, catalog: Dimensions
) -> DataFrame:
    """Return each request with its ``outcome`` and selected recommendation (nulls if none)."""
    topic = F.col("topic")
    has_product = F.isnotnull("product_id")
    has_store = F.isnotnull("store_id")
    has_unknown_id = (has_product & ~F.col("known_product")) | (
        has_store & ~F.col("known_store")
    )
    strategy = first_match(
        {
            _PAIR_LATEST: has_product & has_store & (topic != "detail"),
            _PRODUCT_HIGHEST_RISK: has_product & topic.isin("risk", "detail"),
            _PRODUCT_LARGEST_REORDER: has_product,
            _STORE_HIGHEST_RISK: topic == "detail",
            _LARGEST_HIGH_RISK_REORDER: topic == "risk",
        },
        _LARGEST_URGENT_REORDER,
    )
    subject_keys = _build_subject_keys()
    keyed_requests = (
        catalog.flag(requests)
        .withColumns(
            {
                "unknown": has_unknown_id,
                "pick": F.when(needs_recommendation() & ~has_unknown_id, strategy),
            }
        )
        .withColumns(subject_keys)
        .drop(*STORE_PRODUCT_KEY)
    )
    outcome = first_match(
        {NOT_FOUND: F.col("unknown"), NO_DATA: F.isnull("dt")}, ANSWERED
    )
    return lookup_join(
        keyed_requests,
        _select_top_recommendations(recommendations),
        ["pick", *subject_keys],
        "left",
    ).select(
        "question_id",
        "verdict",
        "topic",
        outcome.alias("outcome"),
        *RECOMMENDATION_COLUMNS,
        "risk_explanation",
    )


def find_matching_rules(
    intents: DataFrame, rules: DataFrame, limit: int = 10
) -> DataFrame:
    """For each name lookup, return the top rules by lift whose antecedent contains the quoted text."""
    lookups = intents.filter(F.col("intent") == NAME_LOOKUP)
    search_terms = materialize(
        lookups.select("question_id", F.lower("quoted_name").alias("fragment"))
    )
    normalized_rules = rules.withColumn("name", F.lower("antecedent_product"))
    # Prune before the join: a fragment's top N can only come from each matching name's top N.
    top_rules_per_name = top_n_per_group(
        normalized_rules, ["name"], order_by_lift(), limit
    ).drop("position")
    matches = lookup_join(
        find_substring_matches(search_terms, "fragment", normalized_rules, "name"),
        top_rules_per_name,
        ["name"],
    )
    top_matches = top_n_per_group(matches, ["fragment"], order_by_lift(), limit)
    return lookup_join(search_terms, top_matches, ["fragment"]).select(
        "question_id", "position", *RULE_SIDE_COLUMNS, "confidence", "lift"
    )


def _build_subject_keys() -> dict[str, Column]:
    """Build the product and store join keys; each is null if the ``pick`` strategy ignores it."""
    strategy = F.col("pick")
    uses_product = strategy.isin(
        _PAIR_LATEST, _PRODUCT_HIGHEST_RISK, _PRODUCT_LARGEST_REORDER
    )
    return {
        "pick_product": F.when(uses_product, F.col("product_id")),
        "pick_store": F.when(
            strategy.isin(_PAIR_LATEST, _STORE_HIGHEST_RISK), F.col("store_id")
        ),
    }


def _select_top_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return the top recommendation for each selection strategy and subject."""
    eligible_strategies = F.array(
        *map(
            F.lit,
            (
                _PAIR_LATEST,
                _PRODUCT_HIGHEST_RISK,
                _PRODUCT_LARGEST_REORDER,
                _STORE_HIGHEST_RISK,
            ),
        ),
        F.when(F.col("stockout_risk") == HIGH, _LARGEST_HIGH_RISK_REORDER),
        F.when(F.col("replenishment_priority") == HIGH, _LARGEST_URGENT_REORDER),
    )
    subject_keys = _build_subject_keys()
    strategy = F.col("pick")
    candidates = (
        recommendations.select(*RECOMMENDATION_COLUMNS, "risk_explanation")
        .withColumn("pick", F.explode(eligible_strategies))
        .dropna(subset="pick")
        .withColumns(subject_keys)
    )
    sort_order = [
        F.when(
            strategy.isin(_PRODUCT_HIGHEST_RISK, _STORE_HIGHEST_RISK),
            level_order("stockout_risk"),
        ),
        F.when(strategy != _PAIR_LATEST, F.col("recommended_reorder_qty")).desc(),
        F.desc("dt"),
        *STORE_PRODUCT_KEY,
    ]
    return first_per_group(candidates, ["pick", *subject_keys], sort_order)
