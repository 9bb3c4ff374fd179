import pytest

from barlytics import schemas
from barlytics.operators import dashboard, dimensions, reports
from barlytics.operators.lookups import filter_prices
from tests.support import (
    RUN_TS,
    make_bar,
    day,
    make_df,
    make_listing,
    collect_sorted_rows,
    make_universe_df,
)


def make_prices_df(spark, column, **values_by_ticker):
    """Build a prices DataFrame with `column` set to the given daily values for each ticker."""
    rows = [
        {**make_bar(ticker, n, 1.0), column: value}
        for ticker, values in values_by_ticker.items()
        for n, value in enumerate(values)
    ]
    return make_df(spark, schemas.PRICES, rows)


def collect_in_order(df, *columns):
    return [tuple(row[column] for column in columns) for row in df.collect()]


def test_unlisted_ticker_gets_null_market_and_unknown_profile(spark):
    prices = make_prices_df(spark, "close", A=[1.0], X=[1.0])
    universe = make_universe_df(spark, make_listing("A", exchange=None))
    assert collect_sorted_rows(
        dimensions.attach_market(prices, universe), "country", "exchange"
    ) == [
        (None, None),
        ("Northland", None),
    ]
    assert collect_sorted_rows(
        dimensions.attach_profile(prices, universe), "country", "exchange"
    ) == [
        ("Northland", "Unknown"),
        ("Unknown", "Unknown"),
    ]


def test_metadata_uses_latest_name_and_rounds_means_half_even(spark):
    rows = [
        make_bar("A", 1, 1.0002, volume=2),
        make_bar("A", 2, 1.0003, volume=3, company_name="New"),
    ]
    prices = make_df(spark, schemas.PRICES, rows)
    metadata = dimensions.build_metadata(prices, make_universe_df(spark, "A"), RUN_TS)
    assert collect_sorted_rows(metadata) == [
        (
            "A",
            "New",
            "NORTHX",
            "Northland",
            "Lending",
            day(1),
            day(2),
            2,
            1.0002,
            2.0,
            RUN_TS,
        )
    ]
    assert (
        collect_sorted_rows(dimensions.join_metadata(prices, metadata), "company_name")
        == [("New",)] * 2
    )


def test_conform_fact_drops_unknown_columns_and_casts_above_ma50(spark):
    features = spark.sql(
        "SELECT 7 id, 'A' ticker, explode(array('1.0', 'maybe')) above_ma50"
    )
    conformed = dimensions.conform_fact(features, RUN_TS)
    assert conformed.schema.simpleString() == schemas.PRICES.simpleString()
    assert collect_sorted_rows(conformed, "above_ma50", "ma_7", "loaded_at") == [
        (None, None, RUN_TS),
        (1, None, RUN_TS),
    ]


def test_ties_share_rank_and_nulls_sort_lowest(spark):
    prices = make_prices_df(
        spark, "cumulative_return_pct", A=[9.0, None], B=[5.0], C=[5.0], D=[-1.0]
    )
    universe = make_universe_df(spark)
    best = reports.best_performers(prices, universe)
    worst = reports.worst_performers(prices, universe)
    assert collect_in_order(best, "place", "ticker") == [
        (1, "B"),
        (1, "C"),
        (3, "D"),
        (4, "A"),
    ]
    assert collect_in_order(worst, "place", "ticker") == [
        (1, "A"),
        (2, "D"),
        (3, "B"),
        (3, "C"),
    ]


def test_country_returns_round_half_away_from_zero(spark):
    prices = make_prices_df(
        spark, "cumulative_return_pct", A=[-1.005], B=[1.015], C=[None]
    )
    return_stats = reports.country_returns(prices, make_universe_df(spark))
    assert collect_sorted_rows(return_stats) == [("Unknown", 0.01, -1.01, 1.02)]


def test_top_moves_keep_all_ties(spark):
    prices = make_prices_df(spark, "daily_return_pct", A=[1.0, -9.0, 2.0, -2.0, 2.0])
    moves = reports.top_moves(prices)
    assert collect_in_order(moves, "daily_return_pct") == [
        (-9.0,),
        (2.0,),
        (-2.0,),
        (2.0,),
    ]


def test_signal_change_log_and_current_streak(spark):
    prices = make_prices_df(
        spark, "signal", A=["Buy", "Buy", "Sell", "Sell", "Sell", "Buy", "Buy"]
    )
    changes = collect_in_order(
        reports.signal_change_log(prices), "date", "days_in_current_signal"
    )
    assert changes == [(day(6), 1), (day(5), 2), (day(2), 3)]
    assert collect_sorted_rows(reports.current_signal_streak(prices)) == [
        ("A", "Buy", day(5), 2)
    ]


def test_summary_uses_last_non_null_return_while_kpis_keep_null(spark):
    prices = make_prices_df(
        spark, "cumulative_return_pct", A=[1.0, 2.126, None], B=[3.0]
    )
    assert collect_sorted_rows(
        reports.feature_summary(prices), "cumulative_return"
    ) == [(2.13,), (3.0,)]
    assert collect_sorted_rows(
        dashboard.ticker_kpis(prices, ["A"]), "cumulative_return_pct"
    ) == [(None,)]


def test_histogram_bin_includes_lower_edge(spark):
    prices = make_prices_df(
        spark, "daily_return_pct", A=[-0.1, 0.0, 0.4999, 0.5, 9900.0, 1e21]
    )
    bins = collect_sorted_rows(dashboard.return_histogram(prices), "bin_start", "days")
    assert bins == [(-0.5, 1), (0.0, 2), (0.5, 1), (9900.0, 1), (1e21, 1)]


def test_market_leaders_break_ties_by_ascending_ticker(spark):
    prices = make_prices_df(spark, "volatility_21", b=[2.0], B=[2.0], C=[1.0])
    assert collect_sorted_rows(
        dashboard.market_leaders(prices, make_universe_df(spark, "C"), by="sector")
    ) == [
        ("overall", "All", "volatility_21", "B", 2.0),
        ("sector", "Lending", "volatility_21", "C", 1.0),
        ("sector", "Unknown", "volatility_21", "B", 2.0),
    ]


def test_lookup_filters_are_optional(spark):
    prices = make_prices_df(spark, "signal", A=["Buy", "Sell", "Buy"], B=["Buy"])
    assert filter_prices(prices).count() == 4
    assert filter_prices(prices, tickers=[]).count() == 0
    assert filter_prices(prices, start=day(1), end=day(2)).count() == 2
    universe = make_universe_df(spark, "A")
    assert (
        filter_prices(prices, universe, signal="Buy", country="Northland").count() == 2
    )
    with pytest.raises(ValueError):
        filter_prices(prices, country="Northland")
