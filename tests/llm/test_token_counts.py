import random
import re

import pytest
from pyspark.sql import functions as F

from barlytics.llm import queries
from barlytics.llm.token_counts import (
    SECTIONS_SCHEMA,
    CrossingPolicy,
    count_tokens,
    concat_fields,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_sentences,
)


def reference_token_counts(offsets, sections, crossing):
    counts = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in offsets:
        overlaps = [
            min(end, section.end) - max(start, section.start) for section in sections
        ]
        overlapping = [index for index, overlap in enumerate(overlaps) if overlap > 0]
        n_crossing += len(overlapping) > 1
        if not overlapping:
            n_outside += 1
        elif crossing is CrossingPolicy.SHARED:
            for index in overlapping:
                counts[index] += overlaps[index] / sum(overlaps[i] for i in overlapping)
        else:
            largest = max(overlapping, key=overlaps.__getitem__)
            index_by_policy = {
                CrossingPolicy.FIRST: overlapping[0],
                CrossingPolicy.LAST: overlapping[-1],
            }
            counts[index_by_policy.get(crossing, largest)] += 1
    return counts, n_crossing, n_outside


@pytest.mark.parametrize("crossing", list(CrossingPolicy))
def test_crossing_policy_matches_reference_counts(spark, vocabulary, encode, crossing):
    rng, rows = random.Random(0), []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *(generate_sentences(rng, 12) for _ in range(40))]
    ):
        bounds = sorted(rng.choices(range(len(text or "") + 1), k=20))
        spans = [
            ("s", start, end)
            for start, end in zip(bounds, bounds[1:])
            if rng.random() < 0.7
        ]
        rows.append((doc_id, text, spans))
    docs = spark.createDataFrame(
        rows, f"{DOCUMENTS_SCHEMA}, sections {SECTIONS_SCHEMA}"
    ).coalesce(1)
    results = collect_by_id(count_tokens(docs, vocabulary, F.col("sections"), crossing))
    for doc_id, text, spans in rows:
        row = results[doc_id]
        assert [tuple(section)[:3] for section in row.sections] == spans
        counts, n_crossing, n_outside = reference_token_counts(
            encode(text).offsets, row.sections, crossing
        )
        assert [section.n_tokens for section in row.sections] == pytest.approx(counts)
        assert (row.n_crossing, row.n_outside) == (n_crossing, n_outside)
        assert row.n_tokens == len(encode(text))
    assert sum(row.n_crossing for row in results.values()) > 100


def test_malformed_sections_are_sorted_and_clamped(spark, vocabulary):
    sections = [
        ("late", 8, 99),
        None,
        ("early", None, 5),
        (None, 3, 7),
        ("reversed", 2, -4),
    ]
    rows = [
        (1, "one two three", sections),
        (2, "one", None),
        (None, None, [("all", None, None)]),
    ]
    docs = spark.createDataFrame(
        rows, f"{DOCUMENTS_SCHEMA}, parts {SECTIONS_SCHEMA}"
    ).coalesce(1)
    results = collect_by_id(
        count_tokens(docs, vocabulary, F.col("parts"), CrossingPolicy.FIRST)
    )
    assert [tuple(section) for section in results[1].sections] == [
        ("early", 0, 5, 2.0),
        ("reversed", 5, 5, 0.0),
        (None, 5, 7, 0.0),
        ("late", 8, 13, 1.0),
    ]
    assert (results[2].n_outside, results[2].sections) == (1, [])
    assert [tuple(section) for section in results[None].sections] == [
        ("all", 0, 0, 0.0)
    ]


def test_counts_tokens_per_field_in_concatenated_text(spark, vocabulary):
    rows = [("Big news", "it rains today", "old")] * 2 + [(None, "quiet", "old")]
    docs = spark.createDataFrame(
        rows, "title string, body string, n_tokens string"
    ).coalesce(1)
    text, sections = concat_fields(
        {"title": F.col("title"), "body": F.col("body")}, " "
    )
    results = count_tokens(docs, vocabulary, sections, text=text).collect()
    assert [
        (row.n_tokens, [(s.name, s.n_tokens) for s in row.sections]) for row in results
    ] == [
        (5, [("title", 2.0), ("body", 3.0)]),
        (5, [("title", 2.0), ("body", 3.0)]),
        (1, [("title", 0.0), ("body", 1.0)]),
    ]


def test_regex_sections_cover_entire_text(spark, vocabulary, encode):
    texts = [*EDGE_CASE_TEXTS, "many words here\n" * 80_000]
    results = collect_by_id(
        count_tokens(documents(spark, texts), vocabulary, re.compile("\n"))
    )
    for doc_id, text in enumerate(texts):
        sections = results[doc_id].sections
        assert [
            text[section.start : section.end] for section in sections
        ] == re.findall(".*\n|.+", text or "")
        assert (
            sum(section.n_tokens for section in sections)
            == results[doc_id].n_tokens
            == len(encode(text))
        )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_section_counts_sum_to_total_on_sample_corpus(spark, data_dir, encode):
    results = collect_by_id(queries.sentence_token_counts(spark, data_dir))
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        row = results[doc.doc_id]
        assert (
            sum(section.n_tokens for section in row.sections)
            == row.n_tokens
            == len(encode(doc.text))
        )
