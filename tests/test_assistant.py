"""Tests that assistant answers are grounded in the correct rows, using synthetic questions."""

import pytest

from shelfcast import catalog
from shelfcast.assistant import answers, reading
from shelfcast.assistant.queries import assistant_answer_texts
from shelfcast.sources.schemas import QUESTIONS
from tests.builders import (
    make_dimensions,
    make_source_df,
    question,
    make_recommendations,
    make_df,
)
from tests.support import assert_matches_sql, column, run_sql, collect_tuples

# (question, expected outcome, expected substring of the answer)
CASES = [
    ("Tell me a joke", "unrelated", "only answer"),
    ("Who is the supplier of product 1?", "unsupported", "suppliers"),
    ("Why is product 44 at risk?", "not_found", "isn't in the catalog"),
    ("Show stores like store 44", "not_found", "isn't in the catalog"),
    ("How is store 2 doing?", "no_data", "no figures"),
    (None, "no_data", "no figures"),
    (
        "Why is SKU #1 at risk?",
        "answered",
        "product 1 at store 0 is 5.0 units a day. Because.",
    ),
    ("How much to order of item 1?", "answered", "product 1 at store 1 is 63 units"),
    (
        "Why recommended: sku 0, store 0",
        "answered",
        "14 units for product 0 at store 0",
    ),
    (
        "Suggested reorder for store 1?",
        "answered",
        "store 0 is 21 units, marked Urgent",
    ),
    ("Location 1, please", "answered", "product 2 at store 1"),
    ("Which products need attention?", "answered", "reorder 21; product 0 at store 0"),
    (
        "Show stores",
        "answered",
        "first: store 0: 2 high-risk product-days and 2 urgent",
    ),
    (
        "Popular products?",
        "answered",
        "Pears: 1,200 purchases, 61.5% of them reorders; unnamed",
    ),
]


def run_assistant(spark, recommendations_df, behaviour_rows):
    questions = [
        question(question_id, text) for question_id, (text, _, _) in enumerate(CASES)
    ]
    schema = "product_id long, product_name string, purchase_count long, reorder_rate_pct double"
    return answers.answer_questions(
        make_source_df(spark, QUESTIONS, questions * 2),
        recommendations_df,
        make_df(spark, schema, behaviour_rows),
        make_dimensions(spark),
    )


@pytest.fixture(scope="module")
def answered(spark):
    behaviour_rows = [(1, "Pears", 1200, 61.5), (2, None, 3, 0.0)]
    return (
        run_assistant(spark, make_recommendations(spark), behaviour_rows)
        .orderBy("question_id")
        .collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_answer_has_expected_outcome_and_text(answered, number):
    _, expected_outcome, expected_text = CASES[number]
    assert len(answered) == len(CASES)
    assert answered[number].outcome == expected_outcome
    assert expected_text in answered[number].answer
    assert (answered[number].evidence is not None) == (expected_outcome == "answered")


def test_explode_evidence_returns_rows_with_caveats(spark):
    answers_df = run_assistant(
        spark, make_recommendations(spark), [(1, "Pears", 1200, 61.5)]
    )
    evidence_df = (
        answers.explode_evidence(answers_df)
        .filter("question_id >= 10")
        .drop("topic", "dt", "figures")
    )
    forecast_caveat = answers.FORECAST_CAVEAT
    basket_caveat = answers.BASKET_CAVEAT
    assert sorted(collect_tuples(evidence_df)) == [
        (10, 1, 1, 2, forecast_caveat),
        (11, 1, 0, 0, forecast_caveat),
        (11, 2, 0, 0, forecast_caveat),
        (11, 3, 1, 2, forecast_caveat),
        (12, 1, 0, None, forecast_caveat),
        (12, 2, 1, None, forecast_caveat),
        (13, 1, None, 1, basket_caveat),
    ]


def test_refuses_all_questions_without_data(spark):
    answers_df = run_assistant(spark, make_recommendations(spark).limit(0), [])
    assert set(column(answers_df, "answer")) == set(answers.REFUSAL_MESSAGES.values())


def test_every_question_is_answered_from_its_evidence_row(spark, awkward):
    answers_df = assistant_answer_texts(spark, awkward)
    rows = answers_df.collect()
    question_count = run_sql(
        "SELECT count(DISTINCT question_id) FROM assistant_questions", awkward
    )
    assert [(len(rows),)] == collect_tuples(question_count)
    assert all(row.answer.endswith(".") and "null" not in row.answer for row in rows)

    evidence_df = answers_df.filter(
        "outcome NOT IN ('unrelated', 'unsupported') "
        "AND topic IN ('risk', 'reason', 'quantity', 'detail')"
    ).drop("answer", "evidence", "limitation")
    query = f"SELECT {', '.join(evidence_df.columns)} FROM ({catalog.sql('question_evidence')})"
    assert_matches_sql(evidence_df, query, awkward)


def test_long_questions_are_parsed_without_truncation(spark):
    padding, name = " " * 300_000, "x" * 300_000
    text = f"product{padding}? basket '{name}' store{padding}7 #{'0' * 1000}5"
    intents_df = reading.extract_intents(
        make_source_df(spark, QUESTIONS, [question(1, text)])
    )
    assert collect_tuples(intents_df) == [(1, "product_basket_lookup", 5, 7, name)]
