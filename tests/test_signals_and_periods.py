import pytest

from barlytics.operators import markets, periods, signals
from tests.support import (
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    day,
    collect_sorted_rows,
    make_universe_df,
)

# Prices fall for 30 days, rise for 30 days, then stay flat so the two moving averages converge.
V_SHAPED_CLOSES = (
    [100.0 - n for n in range(30)] + [70.0 + n for n in range(30)] + [99.0] * 25
)


def test_crossover_requires_prior_opposite_signal(spark):
    series = make_bars_df(spark, make_bars_from_closes("A", [*V_SHAPED_CLOSES, 120.0]))
    [crossover] = signals.compute_crossover_outcomes(series).collect()
    assert (crossover.kind, crossover.date, crossover.close) == (
        "Golden Cross",
        day(39),
        79.0,
    )
    assert crossover.return_7_pct == pytest.approx(100 * 7 / 79)


def test_crossover_lookback_skips_hold_days(spark):
    crossovers = signals.compute_crossover_outcomes(
        make_bars_df(spark, make_bars_from_closes("A", [*V_SHAPED_CLOSES, 90.0]))
    )
    assert collect_sorted_rows(crossovers, "date", "kind", "return_7_pct")[-1] == (
        day(85),
        "Death Cross",
        None,
    )


def test_backtest_has_no_lookahead_bias(spark):
    [result] = signals.signal_backtest(
        make_bars_df(spark, make_bars_from_closes("A", V_SHAPED_CLOSES))
    ).collect()
    assert result.on_signal_pct == pytest.approx(100 * 99 / 79 - 100)
    assert result.buy_and_hold_pct == pytest.approx(100 * 99 / 80 - 100)


def test_rsi_episode_ends_on_zero_or_null_rsi(spark):
    series = make_bars_df(
        spark,
        make_bars_from_closes("A", V_SHAPED_CLOSES)
        + make_bars_from_closes("CUT", V_SHAPED_CLOSES[:42]),
    )
    episodes = signals.find_rsi_episodes(series)
    assert collect_sorted_rows(episodes.filter("ticker = 'A'")) == [
        ("A", day(31), day(34), "Oversold", 4, 7.14, False),
        ("A", day(40), day(43), "Overbought", 4, 92.86, False),
    ]
    assert collect_sorted_rows(episodes.filter("ongoing"), "ticker", "days") == [
        ("CUT", 2)
    ]


def test_exactly_double_volume_counts_as_spike(spark):
    close_volume_pairs = [
        (100.0, 10),
        (100.0, 20),
        (110.0, 39),
        (99.0, 0),
        (99.0, 50),
        (990.0, 50),
    ]
    series = make_bars_df(
        spark,
        [
            make_bar("A", n, close, volume=v)
            for n, (close, v) in enumerate(close_volume_pairs)
        ],
    )
    assert collect_sorted_rows(
        signals.volume_spike_moves(series, make_universe_df(spark))
    ) == [
        ("Unknown", False, 2, pytest.approx(5), 0.0),
        ("Unknown", True, 1, pytest.approx(10), 1.0),
    ]


def test_monthly_return_requires_previous_calendar_month(spark):
    close_by_day = {30: 10.0, 31: 11.0, 32: 0.0, 100: 50.0}
    series = make_bars_df(
        spark, [make_bar("A", n, close) for n, close in close_by_day.items()]
    )
    rankings = markets.rank_monthly_performers(series, make_universe_df(spark))
    assert collect_sorted_rows(rankings) == [("Unknown", "2024-02", 1, "A", 11.0, 10.0)]


def test_monthly_bars_ignore_null_prices(spark):
    series = make_bars_df(
        spark, make_bars_from_closes("A", [None, 3.0, 9.0, 1.0, 4.0, None])
    )
    assert collect_sorted_rows(periods.aggregate_monthly_bars(series)) == [
        ("A", "2024-01", 3.0, 9.0, 1.0, 4.0, 600, 6)
    ]


def test_dividend_yield_uses_trailing_year_ending_at_last_valid_close(spark):
    values_by_day = {
        0: (50.0, 9.0),
        1: (50.0, 1.5),
        200: (None, 0.5),
        365: (40.0, None),
        366: (0.0, 9.0),
    }
    rows = [
        make_bar("A", n, close, dividends=dividend)
        for n, (close, dividend) in values_by_day.items()
    ]
    yields = periods.compute_dividend_yield(make_bars_df(spark, rows))
    assert collect_sorted_rows(yields) == [("A", day(365), 40.0, 2, 2.0, 5.0)]
