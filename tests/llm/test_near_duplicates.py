import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlytics.llm import near_duplicates
from barlytics.llm.alignment import is_within_edit_distance
from barlytics.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from barlytics.llm.order_minhash import OrderMinHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    thorough_settings,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_classes(texts):
    tokenized = [re.findall(r"\w+", text.lower()) for text in texts]
    kmers = [
        [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
        for words in tokenized
    ]
    classes = list(range(len(texts)))
    for left_id, right_id in combinations(classes, 2):
        left, right = kmers[left_id], kmers[right_id]
        if classes[left_id] != classes[right_id] and len(
            set(left) & set(right)
        ) * 2 > len(set(left)):
            if 5 * edit_distance(left, right) <= max(len(left), len(right)):
                min_root, max_root = sorted((classes[left_id], classes[right_id]))
                classes = [min_root if root == max_root else root for root in classes]
    return dict(enumerate(classes))


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def sketch_match_rate(left, right):
    sketches = OrderMinHash(sketches=400).sketch(
        pa.array([" ".join(left), " ".join(right)]), False
    )
    return np.equal(*sketches.field("keys").to_pylist()).mean()


@thorough_settings
@given(
    st.lists(st.integers(0, 2), max_size=70), st.lists(st.integers(0, 2), max_size=70)
)
def test_banded_edit_distance_matches_full_matrix(left, right):
    distance = edit_distance(left, right)
    arrays = (np.array(left, int), np.array(right, int))
    assert is_within_edit_distance(*arrays, distance) and is_within_edit_distance(
        *arrays, distance + 3
    )
    assert distance == 0 or not is_within_edit_distance(*arrays, distance - 1)


def test_banded_edit_distance_handles_large_shift():
    left = np.arange(3000)
    right = np.r_[left[200:], 5000:5200]
    assert is_within_edit_distance(left, right, 400) and not is_within_edit_distance(
        left, right, 399
    )


def test_sketches_are_sensitive_to_order_and_frequency():
    rng = random.Random(0)
    segments = [generate_words(rng, 100) for _ in range(8)]
    words = sum(segments, [])
    assert sketch_match_rate(words, apply_random_edits(rng, words, 5)) > 0.7
    assert sketch_match_rate(words, sum(reversed(segments), [])) < 0.03
    assert sketch_match_rate(segments[0] * 2, segments[0] * 8) < 0.03


def test_candidate_recall_at_similarity_threshold():
    rng, texts = random.Random(1), []
    for _ in range(1000):
        words = generate_words(rng, 104)
        edited_words = ["x" if i % 25 == 12 else word for i, word in enumerate(words)]
        texts += [" ".join(words), " ".join(edited_words)]
    keys = np.array(
        OrderMinHash().sketch(pa.array(texts), False).field("keys").to_pylist()
    )
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() >= 0.995


@pytest.mark.parametrize("block_texts", [512, 3])
def test_near_duplicate_classes_match_brute_force(spark, block_texts):
    rng, texts = random.Random(2), []
    for n_words, n_copies, max_edits in [
        (60, 60, 3),
        (40, 5, 2),
        (150, 8, 7),
        (3, 2, 0),
    ]:
        words = generate_words(rng, n_words)
        texts += [
            apply_random_edits(rng, words, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    boilerplate = generate_words(rng, 70)
    for _ in range(25):
        original = boilerplate + generate_words(rng, 20)
        texts += [original, apply_random_edits(rng, original, 1)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts = [" ".join(words) for words in texts] + [" ".join(texts[-1]).upper() + "!"]
    rng.shuffle(texts)
    classes = near_duplicate_classes(documents(spark, texts), block_texts=block_texts)
    assert dict(classes.collect()) == brute_force_classes(texts)


def test_finds_pairs_that_share_only_an_oversized_bucket(spark, monkeypatch):
    """With one sketch of one k-mer, boilerplate puts most texts into a single bucket."""
    rng, captured = random.Random(3), []
    boilerplate = generate_words(rng, 75)
    originals = [boilerplate + generate_words(rng, 25) for _ in range(30)]
    texts = [" ".join(words + suffix) for suffix in ([], ["!"]) for words in originals]
    texts += [" ".join(boilerplate + generate_words(rng, 25)) for _ in range(30)]
    original_fn = near_duplicates._unsettled
    monkeypatch.setattr(
        near_duplicates,
        "_unsettled",
        lambda *args: captured.append(original_fn(*args)) or captured[0],
    )
    minhash = OrderMinHash(minima=1, sketches=1)
    classes = near_duplicate_classes(documents(spark, texts), minhash, block_texts=4)
    assert dict(classes.collect()) == {
        n: n - 30 if 30 <= n < 60 else n for n in range(90)
    }
    assert max(row.doc_id for row in captured[0].collect()) < 60


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark):
    rng = random.Random(4)
    long_doc = generate_words(rng, 200_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, "!!! ???"), (21, "???"), (22, "A!")]
    rows += [
        (30, " ".join(long_doc)),
        (31, " ".join(apply_random_edits(rng, long_doc, 40))),
    ]
    rows += [(40, "twice"), (40, "twice"), (41, "other"), (41, "twice"), (42, "OTHER")]
    rows += [(None, "twice"), (None, "twice")]
    schema = "`root.x` string not null, doc_id long, text string"
    docs = spark.createDataFrame([("x", *row) for row in rows], schema).coalesce(2)
    duplicate_of = {1: 0, 20: 4, 22: 5, 31: 30, 41: 40, 42: 40}
    classes = Counter(map(tuple, near_duplicate_classes(docs).collect()))
    assert classes == Counter(
        (doc_id, duplicate_of.get(doc_id, doc_id)) for doc_id, _ in rows
    )
    rows.remove((40, "twice"))
    deduplicated = Counter(map(tuple, drop_near_duplicates(docs).collect()))
    assert deduplicated == Counter(
        ("x", *row) for row in rows if row[0] not in duplicate_of
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
