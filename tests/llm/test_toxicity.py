import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlytics.llm import queries
from barlytics.llm.positive_unlabelled import compute_risk_gradients, sigmoid
from barlytics.llm.toxicity import (
    drop_toxic,
    fit_from_labels,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words

# Synthetic toxic terms: three words and a stem that takes any suffix.
TOXIC_WORDS = ["zwonk", "quizzle", "jaxxy"]
TOXIC_STEM = "vywy"
NEUTRAL_WORDS = generate_words(random.Random(0), 400)
LABELS_SCHEMA = "doc_id long, toxic int"


def written(rng, toxic):
    toxic_terms = (
        rng.sample([*TOXIC_WORDS, TOXIC_STEM + generate_words(rng, 1)[0]], 2)
        if toxic
        else []
    )
    return " ".join(
        rng.choices(NEUTRAL_WORDS, k=rng.randint(5, 60))
        + toxic_terms[: rng.randint(1, 2)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    positives = documents(spark, [written(rng, True) for _ in range(200)])
    unlabelled = documents(
        spark, [written(rng, n % 5 == 0) for n in range(1500)] + ["copy"] * 900
    )
    return fit_toxicity_model(
        positives, unlabelled, prior=0.2, max_toxic=150, max_unlabelled=1000
    )


@pytest.mark.parametrize("unlabelled_margin", [0.5, -4.0])
def test_gradients_match_finite_differences_with_negative_risk_correction(
    unlabelled_margin,
):
    margins = np.r_[2.0, 3.0, unlabelled_margin, -5.0]
    is_positive = np.arange(4) < 2

    def objective(margins):
        negative_class_risk = (
            sigmoid(margins[2:]).mean() - 0.2 * sigmoid(margins[:2]).mean()
        )
        total_risk = 0.2 * sigmoid(-margins[:2]).mean() + negative_class_risk
        assert (negative_class_risk < 0) == (unlabelled_margin < 0)
        return -negative_class_risk if negative_class_risk < 0 else total_risk

    expected = [
        (objective(margins + step) - objective(margins)) / 1e-7
        for step in np.eye(4) * 1e-7
    ]
    assert compute_risk_gradients(margins, is_positive, 0.2) == pytest.approx(
        expected, abs=1e-6
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    rng = random.Random(2)
    texts = [written(rng, doc_id % 2) for doc_id in range(400)]
    scored = score_toxicity(documents(spark, texts), model).collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in scored]) > 0.99


def test_distinguishes_stem_in_two_words_from_one_repeated_word(spark):
    rng = random.Random(3)

    def make_texts(count, *repeats):
        def make_stem_variants():
            return "".join(
                f" {TOXIC_STEM}{generate_words(rng, 1)[0]}" * times for times in repeats
            )

        return [written(rng, False) + make_stem_variants() for _ in range(count)]

    unlabelled = documents(spark, make_texts(100, 1, 1) + make_texts(400, 1))
    model = fit_toxicity_model(
        documents(spark, make_texts(80, 1, 1)), unlabelled, prior=0.2
    )
    scored = collect_by_id(
        score_toxicity(
            documents(spark, make_texts(20, 1, 1) + make_texts(20, 3)), model
        )
    )
    assert [scored[doc_id].predicted for doc_id in range(40)] == [1] * 20 + [0] * 20


def test_scores_and_filters_edge_case_documents(spark, model):
    long_text = " ".join(NEUTRAL_WORDS * 600)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " ZWONK!", "zwonk", "zwonk"]
    docs = documents(spark, texts).withColumn("score", F.lit("old"))
    scored = collect_by_id(score_toxicity(docs, model))
    assert [scored[n].predicted for n in range(len(texts))] == [0] * (
        len(texts) - 3
    ) + [1] * 3
    assert (
        0
        <= scored[0].score
        == scored[1].score
        == min(row.score for row in scored.values())
    )
    assert sorted(drop_toxic(docs, model).collect()) == sorted(docs.collect())[:-3]


@pytest.mark.parametrize("texts", [[], ["zwonk", None]])
def test_scores_are_zero_without_positive_examples(spark, texts):
    docs = documents(spark, texts)
    labels = spark.createDataFrame(
        [(0, None), (None, 1), (1, 0), (1, 0), (9, 1)], LABELS_SCHEMA
    )
    scored = score_toxicity(docs, fit_from_labels(docs, labels)).collect()
    assert [(row.score, row.predicted) for row in scored] == [(0, 0)] * len(texts)


def test_held_out_recall_and_precision_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives > 0.85 * sum(row.toxic for row in rows)
    assert true_positives > 0.9 * sum(row.predicted for row in rows)
