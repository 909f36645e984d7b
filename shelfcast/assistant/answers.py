"""Build natural-language answers in which every value comes from a published row."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.assistant import reading
from shelfcast.assistant.evidence import (
    ANSWERED,
    NO_DATA,
    NOT_FOUND,
    with_selected_recommendation,
)
from shelfcast.functions.bands import HIGH, first_match, relabel
from shelfcast.functions.text import format_count, concat_ordered
from shelfcast.operators.filters import filter_by_values
from shelfcast.operators.ranking import SortOrder, top_n
from shelfcast.operators.reshape import union_with_label
from shelfcast.replenishment.browse import quantity_sort_order
from shelfcast.replenishment.recommendations import DAYS_OF_COVER, PRIORITY_NAMES
from shelfcast.replenishment.summaries import summarize_by_store
from shelfcast.sources.schemas import DAILY_KEY
from shelfcast.star.dimensions import Dimensions

MAX_LIST_ITEMS = 5
# Responses used when there is no data to ground an answer in.
REFUSAL_MESSAGES = {
    reading.UNRELATED: "I only answer questions about stock, demand, risk and reorders.",
    reading.UNSUPPORTED: (
        "The data doesn't cover that. It holds sales, forecasts, risks and reorders, but nothing "
        "about expiry dates, suppliers, purchase orders, stock on hand or individual customers."
    ),
    NOT_FOUND: "That product or store isn't in the catalog.",
    NO_DATA: "I have no figures for that. Try naming a product or a store that has a forecast.",
}
FORECAST_CAVEAT = (
    "These are forecasts from past sales. Stock on hand and open orders are unknown."
)
BASKET_CAVEAT = (
    "These are other shops' orders, and their product ids are not this network's."
)


def answer_questions(
    questions: DataFrame,
    recommendations: DataFrame,
    behaviour: DataFrame,
    catalog: Dimensions,
) -> DataFrame:
    """Return one row per question with its topic, outcome, answer, evidence and limitation.

    ``evidence`` is an array of structs, each with its ids, where available, and its ``figures``.
    Store, product and date identify the recommendation if a single one answers the question.
    ``recommendations`` is read three times, so the caller should materialize it.
    """
    resolved_requests = with_selected_recommendation(
        reading.parse_requests(questions), recommendations, catalog
    )
    # There is one overview for each of three topics, so broadcasting them is safe.
    joined = resolved_requests.join(
        F.broadcast(_build_overviews(recommendations, behaviour)), "topic", "left"
    )
    verdict = F.col("verdict")
    lookup_outcome = F.col("outcome")
    outcome = first_match(
        {
            reading.UNRELATED: verdict == reading.UNRELATED,
            reading.UNSUPPORTED: verdict == reading.UNSUPPORTED,
            NOT_FOUND: lookup_outcome == NOT_FOUND,
            ANSWERED: (lookup_outcome == ANSWERED) | F.isnotnull("overview"),
        },
        NO_DATA,
    )
    is_answered = F.col("outcome") == ANSWERED
    refusal = relabel(F.col("outcome"), REFUSAL_MESSAGES)
    recommendation_evidence = F.array(
        _build_evidence_struct(F.lit(1), DAILY_KEY, _format_recommendation_line())
    )
    limitation = F.when(F.col("topic") == "customers", BASKET_CAVEAT).otherwise(
        FORECAST_CAVEAT
    )
    return joined.withColumn("outcome", outcome).select(
        "question_id",
        "topic",
        "outcome",
        F.coalesce(refusal, "overview", _format_recommendation_answer()).alias(
            "answer"
        ),
        F.when(is_answered, F.coalesce("listed", recommendation_evidence)).alias(
            "evidence"
        ),
        F.when(is_answered, limitation).alias("limitation"),
        *DAILY_KEY,
    )


def explode_evidence(answers: DataFrame) -> DataFrame:
    """Return one row per evidence item for each answered question."""
    return answers.select("question_id", "topic", F.inline("evidence"), "limitation")


def _build_evidence_struct(
    position: Column, available_columns: Collection[str], description: Column
) -> Column:
    key_columns = (
        F.col(name) if name in available_columns else F.lit(None).alias(name)
        for name in DAILY_KEY
    )
    evidence_struct = F.struct(position, *key_columns, description)
    return evidence_struct.cast(
        "struct<position: int, store_id: long, product_id: long, dt: date, figures: string>"
    )


def _format_recommendation_answer() -> Column:
    subject = F.format_string("product %d at store %d", "product_id", "store_id")
    demand = F.format_string(
        "%.1f units a day.", F.col("predicted_sales").cast("double")
    )
    quantity = format_count("recommended_reorder_qty", "unit")
    priority = relabel(F.col("replenishment_priority"), PRIORITY_NAMES)
    reorder_text = F.format_string("is %s, marked %s.", quantity, priority)

    def build_sentence(*parts: Column | str) -> Column:
        return F.concat_ws(" ", *map(F.lit, parts))

    explanation = F.col("risk_explanation")
    coverage_text = f"covers {DAYS_OF_COVER} days at an expected"
    answers_by_topic = {
        "quantity": build_sentence("The suggested reorder for", subject, reorder_text),
        "reason": build_sentence(
            "The reorder of",
            quantity,
            "for",
            subject,
            coverage_text,
            demand,
            explanation,
        ),
    }
    default_answer = build_sentence(
        "Expected demand for",
        subject,
        "is",
        demand,
        explanation,
        "The reorder",
        reorder_text,
    )
    return F.coalesce(relabel(F.col("topic"), answers_by_topic), default_answer)


def _format_recommendation_line() -> Column:
    return F.format_string(
        "product %d at store %d on %s: %s risk, %.1f units a day expected, reorder %,d",
        "product_id",
        "store_id",
        F.col("dt").cast("string"),
        "stockout_risk",
        F.col("predicted_sales").cast("double"),
        "recommended_reorder_qty",
    )


def _build_overviews(recommendations: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Build the answer and evidence for topics whose response is the same for every question."""
    product_overview = _build_overview(
        filter_by_values(recommendations, stockout_risk=HIGH),
        quantity_sort_order(),
        _format_recommendation_line(),
        "These high-risk recommendations ask for the largest reorders: %s.",
    )
    store_overview = _build_overview(
        summarize_by_store(recommendations).filter("high_risk_products > 0"),
        [F.desc("high_risk_products"), F.desc("urgent_reorders"), "store_id"],
        F.format_string(
            "store %d: %s and %s",
            "store_id",
            format_count("high_risk_products", "high-risk product-day"),
            format_count("urgent_reorders", "urgent reorder"),
        ),
        "These stores need attention first: %s.",
    )
    customer_overview = _build_overview(
        behaviour,
        [F.desc("purchase_count"), "product_id"],
        F.format_string(
            "%s: %s, %.1f%% of them reorders",
            F.coalesce(
                "product_name", F.format_string("unnamed product %d", "product_id")
            ),
            format_count("purchase_count", "purchase"),
            "reorder_rate_pct",
        ),
        "Shoppers buy these most often: %s. The figures come from unrelated grocery orders, not "
        "from this network's own customers.",
    )
    return union_with_label(
        {
            "products": product_overview,
            "stores": store_overview,
            "customers": customer_overview,
        },
        "topic",
    )


def _build_overview(
    df: DataFrame, sort_order: SortOrder, item_text: Column, template: str
) -> DataFrame:
    list_text = concat_ordered(item_text, ["position"], "; ")
    evidence_struct = _build_evidence_struct(F.col("position"), df.columns, item_text)
    return top_n(df, sort_order, MAX_LIST_ITEMS).agg(
        F.when(list_text.isNotNull(), F.format_string(template, list_text)).alias(
            "overview"
        ),
        F.when(
            list_text.isNotNull(), F.sort_array(F.collect_list(evidence_struct))
        ).alias("listed"),
    )
