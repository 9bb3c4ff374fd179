"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlytics.llm import queries
from barlytics.llm.pii import find_personal_data, fit_pii_model, redact_personal_data
from barlytics.llm.pii_examples import generate_synthetic_examples
from barlytics.llm.pii_graph import EdgeType
from barlytics.llm.pii_patterns import PATTERNS, find_patterns
from barlytics.llm.skip_chain import Graph, SkipChainCrf
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_sentences,
    thorough_settings,
)

FRAGMENTS = [
    *"a@.+- (1",
    "a.b@",
    "x.org",
    "1.2.",
    "256",
    "007",
    "+1 (555) ",
    "4111 1111 ",
    "1111",
]
SAMPLE_TEXT = "Yesterday Okafor left. A note by Dr. Amara Okafor on New York came. Then OKAFOR spoke."


def reference_regex_matches(text):
    """Apply the four PII regexes directly and return valid matches as sorted (start, kind, end)."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return fit_pii_model(
        documents(spark, [generate_sentences(rng, 60) for _ in range(200)])
    )


def collect_pii_spans(spark, model, texts):
    rows_by_id = collect_by_id(find_personal_data(documents(spark, texts), model))
    return [
        [(span.kind, text[span.start : span.end]) for span in rows_by_id[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]


@thorough_settings
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    matches = find_patterns(pa.array([text])).tolist()
    assert sorted(
        (start, kind, end) for _, start, end, kind in matches
    ) == reference_regex_matches(text)


@pytest.mark.parametrize(("loop", "tolerance"), [([], 1e-9), ([(0, 4)], 0.02)])
def test_belief_propagation_matches_exact_marginals(loop, tolerance):
    edges = np.array([(0, 1), (1, 2), (1, 3), (3, 4), *loop]).T
    graph = Graph(
        np.arange(5)[None], np.ones((1, 5)), edges, np.arange(edges.shape[1]) % 2
    )
    crf = SkipChainCrf(
        np.random.default_rng(0).normal(size=(3, 5)), np.array([0.5, 1.5])
    )
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = crf.couplings[graph.edge_kinds] @ (
            labels[edges[0]] == labels[edges[1]]
        )
        exact[labels, range(5)] += np.exp(
            crf.weights[labels, range(5)].sum() + pairwise_score
        )
    # Damped messages converge geometrically to their fixed point.
    converged = crf.marginals(graph, sweeps=60)[0]
    assert converged == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)
    assert crf.marginals(graph)[0] == pytest.approx(converged, abs=1e-5)


def test_labels_propagate_from_unambiguous_mentions(spark, model):
    texts = [
        SAMPLE_TEXT,
        "😀 Ask jane.doe@example.org or support@example.org for support. It was Jane Doe who wrote.",
        "Card 4111 1111 1111 1111 ends in 1111. Use +1 (555) 010-4477, or 010-4477 from 2024 on.",
        "Dear Customer, the General Public License 3.0 applies to order 1234567. SSN: 000-12-3456",
    ]
    assert collect_pii_spans(spark, model, texts) == [
        [("name", "Okafor"), ("name", "Amara Okafor"), ("name", "OKAFOR")],
        [
            ("email", "jane.doe@example.org"),
            ("email", "support@example.org"),
            ("name", "Jane Doe"),
        ],
        [
            ("card", "4111 1111 1111 1111"),
            ("number", "1111"),
            ("phone", "+1 (555) 010-4477"),
            ("number", "010-4477"),
        ],
        [("number", "000-12-3456")],
    ]


def test_label_propagation_requires_skip_edges_and_stays_within_document(spark, model):
    couplings = model.couplings * (np.arange(len(EdgeType)) != EdgeType.SKIP)
    linear_chain_crf = SkipChainCrf(model.weights, couplings)
    assert collect_pii_spans(spark, linear_chain_crf, [SAMPLE_TEXT]) == [
        [("name", "Amara Okafor")]
    ]
    assert (
        collect_pii_spans(spark, model, [SAMPLE_TEXT, "Then Okafor left."] * 8)[1::2]
        == [[]] * 8
    )


def test_precision_and_recall_on_unseen_synthetic_examples(spark, model):
    rng = random.Random(1)
    examples = generate_synthetic_examples(
        [generate_sentences(rng, 80) for _ in range(300)], 300, seed=1
    )
    rows = find_personal_data(
        documents(spark, [text for text, _ in examples]), model
    ).collect()
    predicted = {
        (r.doc_id, *s[1:], s.kind)
        for r in rows
        for s in r.spans
        if s.kind not in PATTERNS
    }
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_handles_edge_case_and_long_texts(spark, model):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Spam Eggs " * 50_000,
        "a" * 500_000 + " @b.c",
        "9" * 9000 + ".1.1.1",
    ]
    distant_mentions = "so Okafor " + "and so on " * 150_000 + "said Mrs Okafor"
    *clean_spans, mention_spans = collect_pii_spans(
        spark, model, [*clean_texts, distant_mentions]
    )
    assert not any(clean_spans) and mention_spans == [("name", "Okafor")] * 2


def test_redaction_preserves_rows_and_schema(spark, model):
    rows = [(1, "Mr Lund, 1.2.3.4@example.org, 10.0.0.1", 0, "x")] * 2
    rows += [(None, None, 5, "x"), (3, "nothing", None, "x")]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, n_chars long, new_text string"
    )
    redacted = redact_personal_data(docs, model)
    expected = [(1, "Mr [NAME], [EMAIL], [IP]", 24, "x")] * 2 + rows[2:]
    assert redacted.dtypes == docs.dtypes
    assert Counter(map(tuple, redacted.collect())) == Counter(expected)


def test_model_trains_on_empty_corpus(spark):
    model = fit_pii_model(documents(spark, []))
    assert collect_pii_spans(spark, model, []) == []
    assert collect_pii_spans(spark, model, ["ask Mr Lund"]) == [[("name", "Lund")]]


def test_sample_corpus_matches_reference_without_false_positives(spark, data_dir):
    rows_by_id = collect_by_id(queries.personal_data_spans(spark, data_dir))
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        row, matches = rows_by_id[doc.doc_id], reference_regex_matches(doc.text)
        expected_spans = ",".join(
            f"{list(PATTERNS)[kind]}:{start}:{end}" for start, kind, end in matches
        )
        assert list(row[1:5]) == [
            sum(match[1] == kind for match in matches) for kind in range(4)
        ]
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert re.sub(r"name:\d+:\d+,?", "", row.spans).rstrip(",") == expected_spans
        for start, end in re.findall(r"name:(\d+):(\d+)", row.spans):
            assert re.search(
                rf"{doc.text[int(start) : int(end)].lower()}\S*@", doc.text
            )
