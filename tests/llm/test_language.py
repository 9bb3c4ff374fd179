import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlytics.llm import queries
from barlytics.llm.arrays import sizes_to_bounds
from barlytics.llm.language import fit_language_model, identify_languages, viterbi
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words

# Synthetic languages, each with its own alphabet.
ALPHABETS = {
    "north": "aeiklmnt",
    "south": "aoubdgrs",
    "east": "абвгдежз",
    "far": "日本語文字山川",
}


def generate_text(lang, n_words, seed=0):
    return " ".join(generate_words(random.Random(seed), n_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, 300, seed))
        for lang in ALPHABETS
        for seed in range(1, 5)
    ]
    rows += [(None, "unlabelled"), ("silent", "123"), ("north", None)]
    return fit_language_model(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    )


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(0)
    bounds = sizes_to_bounds(rng.integers(0, 7, 60))
    scores = rng.integers(-6, 1, (3, bounds[-1])).astype(np.float32)
    labels = viterbi(scores, bounds, penalty=2.5)

    def score_path(path, start):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[label, start + i] for i, label in enumerate(path))
            - 2.5 * switches
        )

    for start, end in pairwise(bounds):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == best_score


def test_mixed_language_text_is_split_into_spans(spark, model):
    segments = [("north", 40), ("south", 15), ("east", 1), ("north", 10)]
    text = "😀 " + " 42, ".join(
        generate_text(lang, n_words) for lang, n_words in segments
    )
    (row,) = identify_languages(documents(spark, [text]), model).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == [
        (lang, generate_text(lang, n_words)) for lang, n_words in segments
    ]
    assert row.lang_pred == "north" and 0.6 < row.score < 0.9


def test_switch_penalty_suppresses_single_word_span_unless_script_changes(spark, model):
    texts = [
        f"{generate_text('north', 20)} {word} {generate_text('north', 20)}"
        for word in ("bog", "где")
    ]
    predictions = collect_by_id(identify_languages(documents(spark, texts), model))
    assert [[span.lang for span in predictions[doc_id].spans] for doc_id in (0, 1)] == [
        ["north"],
        ["north", "east", "north"],
    ]


def test_edge_case_texts_get_known_language_or_undetermined(spark, model):
    assert model.languages == sorted(ALPHABETS)
    late_switch_text = (
        generate_text("north", 1000) + " " + generate_text("south", 30_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301",
        "αβγ",
        "山川日本" * 400_000,
        late_switch_text,
        late_switch_text,
    ]
    docs = documents(spark, texts).withColumns(
        {"score": F.lit("old"), "result": F.lit("kept")}
    )
    predictions = collect_by_id(identify_languages(docs, model))
    for doc_id, text in enumerate(texts):
        row = predictions[doc_id]
        if any(character.isalpha() for character in text or ""):
            assert (
                row.lang_pred in ALPHABETS
                and 0 < row.score <= 1
                and row.result == "kept"
            )
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert [predictions[len(texts) - offset].lang_pred for offset in (3, 2, 1)] == [
        "far",
        "south",
        "south",
    ]


def test_handles_untrained_model_null_text_and_empty_input(spark, model):
    untrained = fit_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert (
        identify_languages(documents(spark, ["words"]), untrained).first().lang_pred
        == "und"
    )
    assert (
        identify_languages(documents(spark, [None]), model).first().lang_pred == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    ground_truth = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = (
        queries.document_languages(spark, data_dir)
        .join(ground_truth, "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == ground_truth.count()
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.97
    )
