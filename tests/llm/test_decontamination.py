import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlytics.llm import arrays, decontamination, queries
from barlytics.llm.decontamination import (
    redact_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents

ITEMS_SCHEMA = "item_id long, text string"


def find_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(text, items, window_size):
    word_matches = find_words(text)
    words = [match[0] for match in word_matches]
    hit_indices = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_words(item_text)]
        size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hit_indices.update(range(i, i + size))
                item_ids.add(item_id)
    starts = [
        word_matches[i].start() for i in sorted(hit_indices) if i - 1 not in hit_indices
    ]
    ends = [
        word_matches[i].end() for i in sorted(hit_indices) if i + 1 not in hit_indices
    ]
    return (
        len(words),
        len(hit_indices),
        sorted(map(str, item_ids - {None})),
        list(zip(starts, ends)),
    )


def generate_text(rng, n_words):
    words = rng.choices(["a", "B", "é", "É", "7", "😀x"], k=n_words)
    return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)


@pytest.mark.parametrize("bytes_per_pass", [10**6, 400])
def test_find_contamination_matches_brute_force(spark, bytes_per_pass):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(rng, rng.randint(3, 9))) for item_id in range(8, 20)
    ]
    items += [
        (None, "a a"),
        (1, None),
        (2, "?!"),
        (3, "emoji"),
        items[0],
        (9, items[2][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(0, 90)) for _ in range(80)),
    ]
    texts.append("é" * 600_000 + " " + items[3][1])
    docs = documents(spark, texts).withColumns(
        {"n_hit": F.lit("old"), "hits": F.lit("kept")}
    )
    rows_by_id = collect_by_id(
        find_contamination(
            docs, spark.createDataFrame(items, ITEMS_SCHEMA), 4, bytes_per_pass
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        result = (
            row.n_words,
            row.n_hit,
            row.item_ids,
            [tuple(span) for span in row.spans],
        )
        assert (
            result == brute_force_contamination(text, items, 4) and row.hits == "kept"
        )
    assert sum(row.n_hit > 0 for row in rows_by_id.values()) > 40


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(arrays, "mix", lambda values: np.zeros(len(values), np.uint64))
    items = pa.table({"item_id": ["1", "2", "3"], "text": ["ab c", "x y", "AB, C"]})
    windows = decontamination._WindowSet.of(items, 2)
    starts, matches = windows.occurrences(
        decontamination._WordStream(pa.array(["a bc ab c"])), 2
    )
    assert set(starts) == {2} and windows.ids_of(matches) == {"1", "3"}


def test_drop_and_redact_affect_only_contaminated_content(spark):
    benchmark = spark.createDataFrame([(1, "one two three")], ITEMS_SCHEMA)
    rows = [(1, "one, ONE two\nthree! two three", 29, "x"), (None, None, 7, "x")]
    rows += [(3, "one two", 7, "x")] * 2
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, n_chars long, spans string"
    )
    assert Counter(map(tuple, drop_contaminated(docs, benchmark).collect())) == Counter(
        rows[1:]
    )
    redacted = redact_contaminated_spans(docs, benchmark)
    expected = [(1, "one, [REMOVED]! two three", 25, "x"), *rows[1:]]
    assert redacted.columns == docs.columns and Counter(
        map(tuple, redacted.collect())
    ) == Counter(expected)


def test_handles_empty_inputs(spark):
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    (row,) = find_contamination(documents(spark, ["a b"]), empty_benchmark).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (2, 0, [], [])
    assert drop_contaminated(documents(spark, []), empty_benchmark).collect() == []


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    result = queries.benchmark_contamination(spark, data_dir).collect()
    assert Counter(map(tuple, result)) == Counter(expected) and any(
        row[-1] for row in expected
    )
