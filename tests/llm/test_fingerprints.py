import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barlytics.llm.hamming import BlockTables, find_similar_pairs, with_neighbours
from barlytics.llm.simhash import fingerprint, compute_idf
from barlytics.llm.text import hash_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def collect_fingerprints(spark, texts, idf=None):
    fingerprints = dict(
        documents(spark, texts).select("doc_id", fingerprint("text", idf)).collect()
    )
    return [fingerprints[doc_id] for doc_id in range(len(texts))]


def reference_simhash(text):
    bit_sums = [0] * 64
    for word_hash, count in Counter(
        hash_words(pa.array([text or ""]))[0].tolist()
    ).items():
        for bit in range(64):
            bit_sums[bit] += math.ceil((1 + math.log(count)) * 256) * (
                1 if word_hash >> bit & 1 else -1
            )
    return to_signed_int64(
        sum((bit_sum > 0) << bit for bit, bit_sum in enumerate(bit_sums))
    )


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(0)
    words = generate_words(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(words, k=n)) for n in (2, 50, 900, 300_000)),
    ]
    assert collect_fingerprints(spark, texts) == [
        reference_simhash(text) for text in texts
    ]


def test_idf_weighting_reduces_similarity_from_common_words(spark):
    rng = random.Random(1)
    common_words = generate_words(rng, 60)
    texts = [" ".join(common_words * 5 + generate_words(rng, 100)) for _ in range(40)]
    idf = compute_idf(documents(spark, texts))
    unweighted = collect_fingerprints(spark, texts)
    *weighted, near_duplicate = collect_fingerprints(
        spark, [*texts, texts[0].upper() + " more"], idf
    )
    assert (
        np.mean([hamming_distance(*pair) for pair in combinations(unweighted, 2)]) < 20
    )
    assert np.mean([hamming_distance(*pair) for pair in combinations(weighted, 2)]) > 30
    assert hamming_distance(near_duplicate, weighted[0]) <= 6
    assert np.isfinite(compute_idf(documents(spark, []))).all()


@pytest.mark.parametrize(
    "tables", [BlockTables(), BlockTables(5, 1, 8), BlockTables(0, 1)]
)
def test_hamming_radius_search_matches_brute_force(spark, tables):
    rng, values = random.Random(2), [0] * 50
    for centre in (0, 2**63, *(rng.getrandbits(64) for _ in range(6))):
        for _ in range(40):
            flipped_bits = rng.sample(range(64), rng.randint(0, 5))
            values.append(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    rows = [(value, "old", "kept") for value in [*values, None]]
    df = spark.createDataFrame(
        rows, "fingerprint long, n_links string, node string"
    ).coalesce(2)

    pairs = combinations(sorted(set(values)), 2)
    similar_pairs = [
        (*pair, hamming_distance(*pair))
        for pair in pairs
        if hamming_distance(*pair) <= tables.radius
    ]
    assert sorted(map(tuple, find_similar_pairs(df, tables).collect())) == similar_pairs

    classes = {value: value for value in values}
    for left, right, _ in similar_pairs:
        min_root, max_root = sorted((classes[left], classes[right]))
        classes = {
            value: min_root if root == max_root else root
            for value, root in classes.items()
        }
    match_counts = {
        a: sum(hamming_distance(a, b) <= tables.radius for b in values) for a in values
    }
    expected = [
        (value, "kept", match_counts[value] - 1, classes[value]) for value in values
    ]
    result = Counter(map(tuple, with_neighbours(df, tables).collect()))
    assert result == Counter([*expected, (None, "kept", None, None)])


def test_with_neighbours_handles_empty_input(spark):
    assert (
        with_neighbours(spark.createDataFrame([], "fingerprint long")).collect() == []
    )
