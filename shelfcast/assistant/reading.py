"""Parse and classify questions by applying built-in string functions to their full text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.assistant import phrases
from shelfcast.functions.bands import first_match
from shelfcast.functions.text import contains_any, null_if_empty
from shelfcast.operators.reshape import with_columns_once

OK = "ok"
UNRELATED = "unrelated"
UNSUPPORTED = "unsupported"
NAME_LOOKUP = "product_basket_lookup"
_TEXT_COLUMN = "lower_case_question"

# Entity patterns. Possessive quantifiers keep matching linear on long runs of whitespace.
_PRODUCT_ID_PATTERN = r"(?:sku|product|item)\s*+#?\s*+(\d+)"
_BARE_ID_PATTERN = r"#\s*+(\d+)"
_STORE_ID_PATTERN = r"(?:store|location)\s*+#?\s*+(\d+)"
_QUOTED_NAME_PATTERN = r"""["']([^\n]+?)["']"""


def extract_intents(questions: DataFrame) -> DataFrame:
    """Extract each question's intent and the product, store and quoted name it mentions."""
    keyword_flags = {
        "about_baskets": contains_any(_TEXT_COLUMN, phrases.BASKET_KEYWORDS),
        "about_stores": F.col(_TEXT_COLUMN).contains("store"),
        "about_risk": contains_any(_TEXT_COLUMN, phrases.RISK_KEYWORDS),
    }
    entities = {
        "asked_product": _extract_product_id(),
        "asked_store": _extract_store_id(),
        "quoted_name": _extract_first_group("question", _QUOTED_NAME_PATTERN),
    }
    intent_conditions = {
        NAME_LOOKUP: F.col("about_baskets") & F.isnotnull("quoted_name"),
        "basket_associations": F.col("about_baskets"),
        "high_priority_stores": F.col("about_stores"),
        "product_detail": F.isnotnull("asked_product"),
        "high_risk_products": F.col("about_risk"),
    }
    intent = first_match(intent_conditions, "overall_summary").alias("intent")
    return _annotate_questions(questions, **keyword_flags, **entities).select(
        "question_id", intent, *entities
    )


def check_guardrails(questions: DataFrame) -> DataFrame:
    """Label each question as off topic, asking for untracked data, or answerable."""
    return _annotate_questions(questions, verdict=_guardrail_verdict())


def classify_topics(questions: DataFrame) -> DataFrame:
    """Assign a topic to each question, regardless of its guardrail verdict."""
    return _annotate_questions(questions, topic=_classify_topic())


def parse_requests(questions: DataFrame) -> DataFrame:
    """Return each question's verdict, topic and ids. User-selected ids override ids in the text."""
    return _annotate_questions(
        questions,
        verdict=_guardrail_verdict(),
        topic=_classify_topic(),
        store=F.coalesce("store_id", _extract_store_id()),
        product=F.coalesce("product_id", _extract_product_id()),
    ).withColumnsRenamed({"store": "store_id", "product": "product_id"})


def _annotate_questions(questions: DataFrame, **derived_columns: Column) -> DataFrame:
    """Compute the derived columns, deduplicating last to avoid shuffling the question text."""
    normalized_questions = questions.withColumn(
        _TEXT_COLUMN, F.coalesce(F.lower("question"), F.lit(""))
    )
    return (
        with_columns_once(normalized_questions, derived_columns)
        .select("question_id", *derived_columns)
        .distinct()
    )


def _guardrail_verdict() -> Column:
    is_off_topic = contains_any(
        _TEXT_COLUMN, phrases.OFF_TOPIC_KEYWORDS
    ) & ~contains_any(_TEXT_COLUMN, phrases.DOMAIN_KEYWORDS)
    is_unsupported = contains_any(_TEXT_COLUMN, phrases.UNTRACKED_DATA_KEYWORDS)
    return first_match({UNRELATED: is_off_topic, UNSUPPORTED: is_unsupported}, OK)


def _classify_topic() -> Column:
    topic_conditions = {
        topic: contains_any(_TEXT_COLUMN, keywords)
        for topic, keywords in phrases.TOPIC_KEYWORDS.items()
    }
    return first_match(topic_conditions, phrases.DEFAULT_TOPIC)


def _extract_product_id() -> Column:
    digits = F.coalesce(
        _extract_first_group(_TEXT_COLUMN, _PRODUCT_ID_PATTERN),
        _extract_first_group(_TEXT_COLUMN, _BARE_ID_PATTERN),
    )
    return digits.try_cast("bigint")


def _extract_store_id() -> Column:
    return _extract_first_group(_TEXT_COLUMN, _STORE_ID_PATTERN).try_cast("bigint")


def _extract_first_group(column: str, pattern: str) -> Column:
    return null_if_empty(F.regexp_extract(column, pattern, 1))
