import random
import statistics
from bisect import bisect_left, bisect_right
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from barlytics.functions.kernels import clip_outliers
from barlytics.operators import markets, risk
from barlytics.operators.indicators import add_daily_return
from barlytics.operators.smoothing import compute_smoothed_indicators
from barlytics.queries import analytics
from barlytics.queries.catalog import sql_for
from tests.odd_tables import generate_random_walk
from tests.support import (
    assert_same_rows,
    make_bars_df,
    make_bars_from_closes,
    day,
    make_listing,
    collect_sorted_rows,
    run_sql,
    settings,
    arrow_to_tuples,
    make_universe_df,
)


def make_histories_df(spark, histories):
    return make_bars_df(
        spark,
        [
            row
            for history in histories.items()
            for row in make_bars_from_closes(*history)
        ],
    )


def test_drawdown_dates(spark):
    histories = {
        "BACK": [10.0, 10.0, 5.0, 0.0, 5.0, None, 10.0, 5.0],
        "DOWN": [4.0, 3.0],
        "UP": [1.0, 1.0, 2.0],
    }
    assert collect_sorted_rows(
        risk.compute_max_drawdown(make_histories_df(spark, histories))
    ) == [
        ("BACK", -50.0, day(1), day(2), day(6)),
        ("DOWN", -25.0, day(0), day(1), None),
        ("UP", 0.0, None, None, None),
    ]


def test_beta_and_correlation_for_single_ticker_and_constant_markets(spark):
    bars = make_histories_df(
        spark, {"ALONE": generate_random_walk(random.Random(0), 51), "FLAT": [3.0] * 51}
    )
    universe = make_universe_df(
        spark, "ALONE", make_listing("FLAT", country="Southland")
    )
    assert collect_sorted_rows(
        markets.compute_market_beta(bars, universe), "ticker", "beta", "alpha_pct"
    ) == [
        ("ALONE", 1.0, 0.0),
        ("FLAT", None, None),
    ]
    correlations = markets.cross_market_correlation(bars, universe)
    assert collect_sorted_rows(correlations) == [("Northland", "Southland", 50, None)]


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    groups = arrow_to_tuples(run_sql(data_dir, sql_for("sorted_monthly_returns")))
    actual = collect_sorted_rows(analytics.approx_return_quantiles(spark, data_dir))
    for (country, month, returns), row in zip(groups, actual, strict=True):
        assert row[:3] == (country, month, len(returns))
        rank_tolerance = 0.002 * len(returns) + 1
        for quantile, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), row[3:], strict=True
        ):
            min_rank = bisect_left(returns, estimate) + 1
            max_rank = bisect_right(returns, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(returns)
                <= max_rank + rank_tolerance
            )


def reference_clip_passes(values):
    remaining = {
        i: Fraction(str(value)) for i, value in enumerate(values) if value is not None
    }
    passes = {}
    while len(remaining) > 1:
        mean, variance = statistics.mean(remaining.values()), statistics.variance(
            remaining.values()
        )
        outliers = [
            i for i, value in remaining.items() if (value - mean) ** 2 > 16 * variance
        ]
        if not outliers:
            break
        passes |= dict.fromkeys(outliers, max(passes.values(), default=0) + 1)
        remaining = {i: value for i, value in remaining.items() if i not in passes}
    return passes


def compute_clip_passes(*histories):
    group_ids = np.repeat(
        np.arange(len(histories)), [len(history) for history in histories]
    )
    passes = clip_outliers(np.array(sum(histories, []), dtype=float), group_ids, 4)
    return [
        {
            i: pass_no
            for i, pass_no in enumerate(passes[group_ids == group_id])
            if pass_no
        }
        for group_id in range(len(histories))
    ]


@hypothesis_settings(deadline=None, derandomize=True, database=None)
@given(
    usual=st.lists(st.integers(-3, 3), max_size=30),
    wild=st.lists(st.integers(-(10**9), 10**9), max_size=6),
)
def test_clipping_matches_exact_arithmetic(usual, wild):
    values = usual * 3 + wild
    histories = [values, usual, values[::-1]]
    assert compute_clip_passes(*histories) == [
        reference_clip_passes(history) for history in histories
    ]


def test_value_at_threshold_is_not_clipped():
    for scale in (7, 2**700):
        assert compute_clip_passes(
            [-scale, scale] + [0] * 31, [-scale, scale] + [0] * 32
        ) == [{}, {0: 1, 1: 1}]


def test_large_outliers_do_not_mask_smaller_outliers(spark):
    prices = generate_random_walk(random.Random(0), 200, step=0.01)
    prices[20], prices[90], prices[150] = prices[20] * 100, prices[90] * 1.2, None
    returns = add_daily_return(
        make_histories_df(spark, {"A": prices, "FLAT": [1.0] * 30, "ONE": [1.0, 2.0]})
    )
    ticker_returns = [
        value
        for _, value in collect_sorted_rows(
            returns.filter("ticker = 'A'"), "date", "daily_return_pct"
        )
    ]
    passes = reference_clip_passes(ticker_returns)
    assert max(passes.values()) >= 3
    assert collect_sorted_rows(risk.find_outlier_returns(returns)) == [
        ("A", day(i), ticker_returns[i], passes[i]) for i in sorted(passes)
    ]


def reference_smoothing(values, seed_rows, alpha):
    smoothed = [None] * len(values)
    for i in range(seed_rows - 1, len(values)):
        if i == seed_rows - 1:
            smoothed[i] = statistics.fmean(values[:seed_rows])
        else:
            smoothed[i] = smoothed[i - 1] + (values[i] - smoothed[i - 1]) * alpha
    return smoothed


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_smoothing_matches_reference_for_any_batch_size(spark, batch_rows):
    rng = random.Random(0)
    histories = {
        f"T{n}": generate_random_walk(rng, rng.choice([1, 6, 7, 15, 40]))
        for n in range(10)
    }
    histories["GAPS"] = [
        None,
        0.0,
        -1.0,
        *generate_random_walk(rng, 10),
        None,
        *generate_random_walk(rng, 300),
    ]
    histories["RISES"] = [*map(float, range(30)), 1.0, 1.0]
    expected = []
    for ticker in sorted(histories):
        days = [
            day(n) for n, close in enumerate(histories[ticker]) if close is not None
        ]
        prices = [close for close in histories[ticker] if close is not None]
        gains = reference_smoothing(np.diff(prices).clip(min=0).tolist(), 14, 1 / 14)
        losses = reference_smoothing(
            (-np.diff(prices)).clip(min=0).tolist(), 14, 1 / 14
        )
        rsi = [
            100 * gain / (gain + loss) if loss else None
            for gain, loss in zip(gains, losses)
        ]
        fast_ema, slow_ema = reference_smoothing(prices, 7, 2 / 8), reference_smoothing(
            prices, 21, 2 / 22
        )
        expected += [
            (ticker, *row)
            for row in zip(days, prices, fast_ema, slow_ema, [None, *rsi])
        ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = collect_sorted_rows(
            compute_smoothed_indicators(
                make_histories_df(spark, histories).repartition(3)
            )
        )
    assert_same_rows(actual, expected, tolerance=1e-12)
