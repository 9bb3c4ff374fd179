import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from barlytics.functions.kernels import (
    quantize_vectors,
    label_components,
    flag_similarity_candidates,
)
from barlytics.operators.components import connected_components
from barlytics.operators.similarity import (
    SimilarityConfig,
    find_comovement_groups,
    choose_lsh_params,
    find_similar_ticker_pairs,
)
from tests.support import (
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    day,
    make_listing,
    collect_sorted_rows,
    make_universe_df,
)

DAYS = 80
PERIOD = SimilarityConfig(day(1), day(DAYS))


@pytest.fixture(scope="module")
def moves():
    """Generate daily returns: independent series, noisy clusters, duplicates and a correlated chain."""
    rng = np.random.default_rng(0)
    returns = {f"LONE{n}": rng.normal(size=DAYS) for n in range(40)}
    for cluster in range(8):
        common_factor = rng.normal(size=DAYS)
        returns |= {
            f"F{cluster}-{n}": common_factor + 0.47 * rng.normal(size=DAYS)
            for n in range(8)
        }
    returns |= dict.fromkeys([f"COPY{n}" for n in range(12)], rng.normal(size=DAYS))
    chain_returns = rng.normal(size=DAYS)
    for n in rng.permutation(25):
        chain_returns = 0.89 * chain_returns + 0.456 * rng.normal(size=DAYS)
        returns[f"CHAIN{n}"] = chain_returns
    returns["SHORT"] = np.where(np.arange(DAYS) < 70, returns["COPY0"], 0)
    return returns


@pytest.fixture(scope="module")
def series(spark, moves):
    rows = (
        make_bars_from_closes("FLAT", [1.0] * DAYS)
        + make_bars_from_closes("NEW", [1.0, 1.1] * 25)
        + [make_bar("COPY0", 99, 90.0)]
    )
    for ticker, returns in moves.items():
        prices = 100 * np.cumprod([1, *(1 + np.trim_zeros(returns) / 100)])
        rows += make_bars_from_closes(ticker, prices.tolist())
    return make_bars_df(spark, rows)


@pytest.fixture(scope="module")
def true_pairs(moves):
    unit_vectors = {
        ticker: returns / np.linalg.norm(returns) for ticker, returns in moves.items()
    }
    cosines = {
        (a, b): unit_vectors[a] @ unit_vectors[b]
        for a, b in combinations(sorted(unit_vectors), 2)
    }
    return {
        pair: cosine for pair, cosine in cosines.items() if cosine >= PERIOD.threshold
    }


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


@pytest.mark.parametrize("chunk_size", [10, 2_000])
def test_similar_pairs_have_high_recall_and_no_duplicates_or_false_positives(
    series, true_pairs, chunk_size
):
    actual = collect_sorted_rows(
        find_similar_ticker_pairs(series, PERIOD, chunk_size=chunk_size)
    )
    assert len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.95 * len(true_pairs)
    for a, b, similarity in actual:
        assert similarity == pytest.approx(true_pairs[a, b], abs=1e-9)


@pytest.mark.parametrize(
    "options", [{}, {"chunk_size": 10}, {"chunk_size": 40, "miss_rate": 1e-6}]
)
def test_comovement_groups_match_brute_force(spark, series, moves, true_pairs, options):
    null_exchange = {"exchange": None}
    overrides = {
        "COPY1": {"sector": "lending"},
        "COPY2": null_exchange,
        "COPY3": null_exchange,
    }
    listings = [
        make_listing(ticker, **overrides.get(ticker, {}))
        for ticker in moves
        if ticker != "COPY4"
    ]
    edges = [pair for pair in true_pairs if not {*overrides, "COPY4"} & set(pair)]
    roots = reference_component_roots(moves, edges)
    sizes = Counter(roots.values())
    assert sizes["CHAIN0"] > 10
    groups = find_comovement_groups(
        series, make_universe_df(spark, *listings), PERIOD, **options
    )
    assert collect_sorted_rows(groups) == sorted(
        (ticker, root, sizes[root]) for ticker, root in roots.items()
    )


def test_quantized_prefilter_keeps_pairs_at_threshold_and_rejects_dissimilar_pairs():
    rng = np.random.default_rng(1)
    for cosine in [0.8, 0.7] * 100:
        vector_a, orthogonal = np.linalg.qr(rng.standard_t(3, size=(250, 2)))[0].T
        vector_b = cosine * vector_a + math.sqrt(1 - cosine**2) * orthogonal
        quantized, errors = quantize_vectors(np.stack([vector_a, vector_b]))
        chunks = dict.fromkeys(["chunk", "low_chunk", "high_chunk"], 0)
        tile = pd.DataFrame({"coarse": quantized, "error": errors, **chunks})
        assert flag_similarity_candidates(tile, 0.8).tolist() == [cosine == 0.8] * 2


@pytest.mark.parametrize("tickers", [0, 700, 10**6, 10**9])
def test_lsh_params_bound_bucket_size_and_miss_rate(tickers):
    bands, bits = choose_lsh_params(tickers, 1_000, threshold=0.8, miss_rate=0.02)
    assert tickers / 2**bits <= 1_000
    assert (1 - (1 - math.acos(0.8) / math.pi) ** bits) ** bands <= 0.02


@pytest.fixture(scope="module")
def graph():
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(100), 100)))
    star_edges = [(150, node) for node in range(100, 200)]
    return (
        chain_edges
        + star_edges
        + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, graph):
    roots = reference_component_roots(range(400), graph)
    actual = connected_components(spark.createDataFrame(graph + graph, "a int, b int"))
    assert collect_sorted_rows(actual) == [
        (node, root) for node, root in roots.items() if node != root
    ]


def test_label_components_matches_reference(graph):
    actual = label_components(400, *np.array(graph).T)
    assert actual.tolist() == list(
        reference_component_roots(range(400), graph).values()
    )
