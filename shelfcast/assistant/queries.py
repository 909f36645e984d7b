"""Query entry points that run each assistant step on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.assistant import answers, evidence, reading
from shelfcast.basket.tables import load_behaviour, load_rules
from shelfcast.replenishment.tables import load_recommendations
from shelfcast.session import run_in_parallel, materialize
from shelfcast.sources.delivery import read_table
from shelfcast.sources.schemas import QUESTIONS
from shelfcast.star.tables import load_dimensions


def question_intents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each question's intent and the product, store and quoted name it mentions."""
    return reading.extract_intents(read_table(spark, folder, QUESTIONS))


def question_guardrails(spark: SparkSession, folder: str) -> DataFrame:
    """Flag questions that are off topic or ask for data the warehouse does not track."""
    return reading.check_guardrails(read_table(spark, folder, QUESTIONS))


def question_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic that each question is routed to."""
    return reading.classify_topics(read_table(spark, folder, QUESTIONS))


def question_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommendation selected for each risk, reorder, product or store question."""
    requests = reading.parse_requests(read_table(spark, folder, QUESTIONS)).filter(
        evidence.needs_recommendation()
    )
    recommendations = load_recommendations(spark, folder)
    catalog = load_dimensions(spark, folder)
    resolved_requests = evidence.with_selected_recommendation(
        requests, recommendations, catalog
    )
    return resolved_requests.drop("verdict", "risk_explanation")


def question_basket_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest rules for each "bought together" question that quotes part of a name."""
    intents = reading.extract_intents(read_table(spark, folder, QUESTIONS))
    return evidence.find_matching_rules(intents, materialize(load_rules(spark, folder)))


def assistant_answer_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a natural-language answer for each question, with its supporting evidence."""
    recommendations, catalog = run_in_parallel(
        spark,
        lambda: materialize(load_recommendations(spark, folder)),
        lambda: load_dimensions(spark, folder),
    )
    questions = read_table(spark, folder, QUESTIONS)
    behaviour = load_behaviour(spark, folder)
    return answers.answer_questions(questions, recommendations, behaviour, catalog)


def assistant_evidence_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per evidence item for each answer, with its limitation."""
    return answers.explode_evidence(assistant_answer_texts(spark, folder))
