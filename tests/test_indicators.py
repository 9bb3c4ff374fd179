import random
import statistics
from fractions import Fraction
from itertools import accumulate, cycle, islice, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlytics.operators import indicators
from barlytics.operators.indicators import (
    drop_warmup,
    enrich_bars,
    compute_latest_features,
)
from barlytics.operators.series import get_latest_per_ticker
from tests.odd_tables import generate_random_walk
from tests.support import (
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    collect_column,
    day,
    collect_sorted_rows,
)


def make_alternating_closes(gain, loss):
    return [
        float(close)
        for close in accumulate(islice(cycle([gain, -loss]), 59), initial=500)
    ]


PRICE_PATTERNS = {
    "rising": [100.0 + n for n in range(60)],
    "falling": [200.0 - n for n in range(60)],
    "flat": [100.0] * 60,
    "weak": make_alternating_closes(3, 7),
    "even": make_alternating_closes(5, 5),
    "strong": make_alternating_closes(7, 3),
    "zero": [10.0, 0.0, 5.0],
    "null": [10.0, None, 12.0, 13.0],
    "no base": [None, 10.0, 11.0],
    "hole": [1.0] * 10 + [None] + [1.0] * 10,
    "bad print": [1.0001] * 3 + [1e200] + [1.0001] * 60,
}


@pytest.fixture(scope="module")
def shapes(spark):
    return make_bars_df(
        spark,
        [
            row
            for ticker, closes in PRICE_PATTERNS.items()
            for row in make_bars_from_closes(ticker, closes)
        ],
    )


@pytest.fixture(scope="module")
def value(shapes):
    rows = enrich_bars(shapes).orderBy("date").collect()
    return lambda ticker, column: [row[column] for row in rows if row.ticker == ticker]


def test_rolling_indicators_are_null_until_window_is_full(value):
    assert value("rising", "ma_7")[:7] == [None] * 6 + [103.0]
    assert value("rising", "ma_21")[:21] == [None] * 20 + [110.0]
    assert value("rising", "ma_50")[:50] == [None] * 49 + [124.5]
    assert value("flat", "volatility_21") == [None] * 21 + [0.0] * 39


def test_moving_average_is_null_when_window_contains_null_close(value):
    assert value("hole", "ma_7")[9:18] == [1.0, *[None] * 7, 1.0]


def test_outlier_has_no_effect_after_leaving_window(value):
    assert value("bad print", "ma_50")[-1] == 1.0001
    assert value("bad print", "volatility_21")[-1] == 0.0


@pytest.mark.parametrize(
    "ticker, signal", [("rising", "Buy"), ("falling", "Sell"), ("flat", "Hold")]
)
def test_signal_compares_moving_average_levels(value, ticker, signal):
    assert value(ticker, "signal") == ["Insufficient Data"] * 20 + [signal] * 40


def test_above_ma50_requires_close_strictly_above_average(value):
    assert value("flat", "above_ma50") == [None] * 49 + [0] * 11
    assert value("rising", "above_ma50")[49] == 1


def test_rsi_is_null_without_losses_and_has_no_zone_at_zero(value):
    assert set(value("rising", "rsi_14")) == set(value("flat", "rsi_14")) == {None}
    assert value("falling", "rsi_14") == [None] * 14 + [0.0] * 46
    assert set(value("falling", "rsi_zone")) == {None}


@pytest.mark.parametrize(
    "ticker, strength, zone",
    [
        ("weak", 30.0, "Oversold"),
        ("even", 50.0, "Neutral-Low"),
        ("strong", 70.0, "Neutral-High"),
    ],
)
def test_rsi_zone_upper_bound_is_inclusive(value, ticker, strength, zone):
    assert (value(ticker, "rsi_14")[-1], value(ticker, "rsi_zone")[-1]) == (
        strength,
        zone,
    )


def test_percentages_are_null_for_missing_close_or_zero_divisor(value):
    assert value("zero", "daily_return_pct") == [None, -100.0, None]
    assert value("null", "daily_return_pct") == [None, None, None, 8.3333]
    assert value("zero", "price_range_pct") == [0.0, None, 0.0]


def test_cumulative_return_uses_first_row_as_baseline(value):
    assert value("rising", "cumulative_return_pct")[::59] == [0.0, 59.0]
    assert value("falling", "cumulative_return_pct")[-1] == -29.5
    assert value("no base", "cumulative_return_pct") == [None] * 3


def test_volume_change_is_null_after_zero_volume(spark):
    rows = [
        make_bar("A", n, 1.0, volume=volume)
        for n, volume in enumerate([100, 0, 0, 50, 75])
    ]
    changes = indicators.add_volume_change(make_bars_df(spark, rows))
    assert collect_column(changes, "volume_change_pct") == [
        None,
        -100.0,
        None,
        None,
        50.0,
    ]


def test_price_range_pct_uses_rounded_range(spark):
    range_df = indicators.price_range(
        make_bars_df(spark, [make_bar("A", 0, 0.01, high=1.00014, low=1.0)])
    )
    assert collect_sorted_rows(range_df, "price_range", "price_range_pct") == [
        (0.0001, 1.0)
    ]


def test_latest_features_match_latest_fact_row_per_ticker(shapes):
    expected = get_latest_per_ticker(drop_warmup(enrich_bars(shapes)))
    assert collect_sorted_rows(compute_latest_features(shapes)) == collect_sorted_rows(
        expected
    )


def test_features_are_independent_of_future_rows_other_tickers_and_partitioning(shapes):
    subset_filter = (F.col("date") < day(55)) & (F.col("ticker") == "strong")
    subset_features = enrich_bars(
        shapes.filter(subset_filter).orderBy(F.desc("date")).repartition(3)
    )
    assert collect_sorted_rows(subset_features) == collect_sorted_rows(
        enrich_bars(shapes).filter(subset_filter)
    )


def test_prices_are_not_truncated_before_averaging(spark):
    series = make_bars_df(
        spark, make_bars_from_closes("A", [1.00004, 1.00004, 1.00014])
    )
    averages = indicators.add_moving_averages(series, [3])
    assert collect_column(averages, "ma_3") == [None, None, 1.0001]


def test_rejects_zero_window_size(shapes):
    with pytest.raises(ValueError):
        indicators.add_moving_averages(shapes, [0])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    window=st.integers(2, 30),
    seed=st.integers(0, 1000),
    gaps=st.sets(st.integers(0, 79), max_size=2),
)
def test_rolling_indicators_match_python_reference_for_any_window_size(
    spark, window, seed, gaps
):
    prices = [
        None if n in gaps else price
        for n, price in enumerate(generate_random_walk(random.Random(seed), 80))
    ]
    series = indicators.add_daily_return(
        make_bars_df(spark, make_bars_from_closes("A", prices))
    )
    series = indicators.add_rolling_volatility(
        indicators.add_moving_averages(series, [window]), window
    )
    rows = indicators.add_rsi(series, window).orderBy("date").collect()

    def get_full_window(values, end, size):
        tail = values[max(0, end + 1 - size) : end + 1]
        return (
            [Fraction(str(x)) for x in tail]
            if len(tail) == size and None not in tail
            else None
        )

    def approx_or_none(expected, decimals):
        return (
            None
            if expected is None
            else pytest.approx(float(expected), abs=0.50001 / 10**decimals)
        )

    returns = [row.daily_return_pct for row in rows]
    for n, row in enumerate(rows):
        window_prices = get_full_window(prices, n, window)
        window_returns = get_full_window(returns, n, window)
        deltas = [
            b - a for a, b in pairwise(get_full_window(prices, n, window + 1) or [])
        ]
        gains = sum(max(delta, 0) for delta in deltas)
        losses = sum(max(-delta, 0) for delta in deltas)
        assert row[f"ma_{window}"] == approx_or_none(
            window_prices and statistics.mean(window_prices), 4
        )
        assert row[f"volatility_{window}"] == approx_or_none(
            window_returns and statistics.stdev(window_returns), 4
        )
        assert row[f"rsi_{window}"] == approx_or_none(
            100 * gains / (gains + losses) if losses else None, 2
        )
