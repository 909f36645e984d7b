"""Tests for the toxicity model's gradients and its accuracy on held-out texts."""

from random import Random

import numpy as np
import pytest

from shelfcast.llm import toxicity
from shelfcast.llm.recurrent import backward, forward, init_weights
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import collect_dict, collect_tuples

# Synthetic toxic vocabulary: two insults, and a stem that is toxic with any suffix.
INSULTS, STEM = ("Grobnik", "flarg"), "zorch"
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_texts(count):
    rng = Random(13)
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(15, 120)).split()
        toxic = doc_id % 4 == 0
        for _ in range(2 * toxic):
            insult = rng.choice([*INSULTS, STEM + rng.choice(SYLLABLES)])
            words.insert(rng.randrange(len(words)), insult)
        yield doc_id, " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_labelled_texts(300))
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        *((doc_id, 0) for doc_id, _ in make_edge_case_rows()),
    ]
    docs_df = documents(spark, [*(row[:2] for row in rows), *make_edge_case_rows()])
    return toxicity.train(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(14)
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = backward(
        weights, forward(weights, inputs, training=True)[1], logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(forward(weights, inputs)[0] @ logit_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_classifies_held_out_texts_accurately(spark, model):
    rows = list(generate_labelled_texts(500))[300:]
    scores = collect_dict(
        toxicity.score(documents(spark, [row[:2] for row in rows]), model),
        "doc_id",
        "score",
    )
    assert (
        np.mean([(scores[doc_id] >= 0.5) == toxic for doc_id, _, toxic in rows]) >= 0.97
    )


def test_detects_unseen_spelling_at_end_of_long_text(spark, model):
    text = generate_text(Random(15), 20_000)
    rows = [(1, text), (2, f"{text} “{STEM.upper()}ISH” ba {STEM}ful, flarg!")]
    (_, clean_score, _), (_, toxic_score, worst_word) = sorted(
        collect_tuples(toxicity.score(documents(spark, rows), model))
    )
    assert clean_score < 0.5 <= toxic_score
    assert 19_968 <= worst_word <= 20_000


def test_edge_case_rows_are_not_toxic_and_schema_is_preserved(spark, model):
    input_df = documents(spark, [*make_edge_case_rows(), (1, "de grobnik lo flarg")])
    scores = collect_tuples(
        toxicity.score(input_df, model)
        .filter("doc_id < 9003")
        .select("doc_id", "score")
    )
    assert sorted(scores)[1:] == [(9000, 0.0), (9001, 0.0), (9002, 0.0)]
    filtered_df = toxicity.drop_toxic(input_df, model)
    assert (filtered_df.dtypes, filtered_df.count()) == (
        input_df.dtypes,
        len(make_edge_case_rows()),
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    toxicity.save(spark, model, str(tmp_path / "model"))
    docs_df = documents(spark, [row[:2] for row in generate_labelled_texts(20)])
    before, after = (
        collect_dict(toxicity.score(docs_df, classifier), "doc_id", "score")
        for classifier in (model, toxicity.load(spark, str(tmp_path / "model")))
    )
    assert before == after


def test_model_trained_without_labels_flags_nothing(spark):
    model = toxicity.train(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert toxicity.score(documents(spark, []), model).count() == 0
    assert (
        toxicity.drop_toxic(
            documents(spark, [(1, "flarg " * 500), (2, None)]), model
        ).count()
        == 2
    )
