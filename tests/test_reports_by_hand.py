"""Check every report against hand-calculated results for a small synthetic price table."""

from datetime import date, datetime

import pytest

from barlytics import schemas
from barlytics.operators import dimensions, markets, quality, reports
from barlytics.plans.drill import run_recovery_drill
from barlytics.plans.load import reconcile_counts, run_load
from barlytics.plans.merge import replace_tickers
from barlytics.plans.publish import (
    Dashboard,
    publish_reports,
    read_published,
    standard_reports,
)
from barlytics.queries import reporting
from barlytics.queries.common import create_loaded_warehouse
from barlytics.sources.csv_files import write_by_ticker
from barlytics.sources.versioned import VersionedTable
from barlytics.sources.warehouse import Warehouse
from tests.support import (
    AS_OF,
    RUN_TS,
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    day,
    make_df,
    in_order,
    make_listing,
    make_quote,
    make_quotes_df,
    collect_sorted_rows,
    make_universe_df,
)

JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
NORTH = "Northland"
SOUTH = "Southland"
UNKNOWN = "Unknown"
LOW = "Neutral-Low"
HIGH = "Neutral-High"
EARLY = "Insufficient Data"

INDICATOR_COLUMNS = "daily_return_pct cumulative_return_pct volatility_21 rsi_14 rsi_zone signal above_ma50"
PRICES = [
    ("A", 29, 10.0, 25.0, 25.0, None, None, None, "Sell", None),
    ("A", 30, 11.0, 10.0, 37.5, 1.5, 60.0, HIGH, "Buy", 0),
    ("A", 31, 12.1, 10.0, 51.25, 2.0, 75.0, "Overbought", "Buy", 1),
    ("B", 29, 20.0, 0.0, 0.0, 3.5, 55.0, HIGH, "Hold", 1),
    ("B", 30, 16.0, -20.0, -20.0, 4.0001, 40.0, LOW, "Sell", 1),
    ("C", 31, 5.5, 10.0, 10.0, 2.0, 80.0, "Overbought", "Buy", 0),
    ("Z", 31, 3.0, -50.0, None, None, None, None, EARLY, None),
]
A, B = ("A", "A Ltd"), ("B", "B Ltd")
C, Z = ("C", "C Ltd"), ("Z", "Z Ltd")

# Expected rows of the 13 standard reports, in output order. The two country_* reports are unordered.
EXPECTED_REPORTS = {
    "portfolio_snapshot": [
        (*A, "NORTHX", NORTH, 12.1, 51.25, 2.0, 75.0, "Buy"),
        (*C, "SOUTHX", SOUTH, 5.5, 10.0, 2.0, 80.0, "Buy"),
        (*B, "NORTHX", NORTH, 16.0, -20.0, 4.0001, 40.0, "Sell"),
        (*Z, UNKNOWN, UNKNOWN, 3.0, None, None, None, EARLY),
    ],
    "best_performers": [
        (1, *A, NORTH, "NORTHX", 51.25),
        (2, *C, SOUTH, "SOUTHX", 10.0),
        (3, *B, NORTH, "NORTHX", -20.0),
        (4, *Z, UNKNOWN, UNKNOWN, None),
    ],
    "worst_performers": [
        (1, *Z, UNKNOWN, UNKNOWN, None),
        (2, *B, NORTH, "NORTHX", -20.0),
        (3, *C, SOUTH, "SOUTHX", 10.0),
        (4, *A, NORTH, "NORTHX", 51.25),
    ],
    "current_rsi": [
        (*C, "SOUTHX", SOUTH, 80.0, "Overbought", "Buy"),
        (*A, "NORTHX", NORTH, 75.0, "Overbought", "Buy"),
        (*B, "NORTHX", NORTH, 40.0, LOW, "Sell"),
        (*Z, UNKNOWN, UNKNOWN, None, None, EARLY),
    ],
    "volatility_ranking": [
        (1, *B, NORTH, "Lending", 4.0001),
        (2, *A, NORTH, "Lending", 2.0),
        (2, *C, SOUTH, UNKNOWN, 2.0),
        (4, *Z, UNKNOWN, UNKNOWN, None),
    ],
    "country_returns": [
        (NORTH, 15.63, -20.0, 51.25),
        (SOUTH, 10.0, 10.0, 10.0),
        (UNKNOWN, None, None, None),
    ],
    "country_volatility": [
        (NORTH, 3.0001, 2.0, 4.0001),
        (SOUTH, 2.0, 2.0, 2.0),
        (UNKNOWN, None, None, None),
    ],
    "rsi_zone_by_country": [
        (NORTH, HIGH, 2),
        (NORTH, LOW, 1),
        (NORTH, "Overbought", 1),
        (SOUTH, "Overbought", 1),
    ],
    "monthly_return_trend": [
        (NORTH, "2024-01", 3.75),
        (NORTH, "2024-02", 10.0),
        (SOUTH, "2024-02", 10.0),
        (UNKNOWN, "2024-02", -50.0),
    ],
    "signal_counts": [
        (*A, NORTH, "NORTHX", "Buy", 2),
        (*A, NORTH, "NORTHX", "Sell", 1),
        (*B, NORTH, "NORTHX", "Sell", 1),
        (*C, SOUTH, "SOUTHX", "Buy", 1),
    ],
    "price_vs_history": [
        (*A, NORTH, 12.1, 11.0333, 9.67, 3),
        (*C, SOUTH, 5.5, 5.5, 0.0, 1),
        (*Z, UNKNOWN, 3.0, 3.0, 0.0, 1),
        (*B, NORTH, 16.0, 18.0, -11.11, 2),
    ],
    "top_moves": [
        ("A", JAN_30, 25.0, None),
        ("A", JAN_31, 10.0, 1.5),
        ("A", FEB_1, 10.0, 2.0),
        ("B", JAN_31, -20.0, 4.0001),
        ("B", JAN_30, 0.0, 3.5),
        ("C", FEB_1, 10.0, 2.0),
        ("Z", FEB_1, -50.0, None),
    ],
    "signal_change_log": [
        ("A", "Buy", FEB_1, 1),
        ("A", "Buy", JAN_31, 2),
        ("B", "Sell", JAN_31, 1),
        ("C", "Buy", FEB_1, 1),
        ("Z", EARLY, FEB_1, 1),
    ],
}

# Expected rows of the remaining dashboard tables.
EXPECTED_DATASETS = {
    "portfolio_kpis": [(4, 2, 2.6667)],
    "feature_summary": [
        ("A", 3, 15.0, 1.75, 67.5, 51.25, 2, 1),
        ("B", 2, -10.0, 3.75, 47.5, -20.0, 0, 1),
        ("C", 1, 10.0, 2.0, 80.0, 10.0, 1, 0),
        ("Z", 1, -50.0, None, None, None, 0, 0),
    ],
    "signal_distribution": [("Buy", 3), ("Sell", 2), ("Hold", 1), (EARLY, 1)],
    "tickers": [
        (*A, "NORTHX", NORTH, "Lending", JAN_30, FEB_1, 3, 11.0333, 100.0, RUN_TS),
        (*B, "NORTHX", NORTH, "Lending", JAN_30, JAN_31, 2, 18.0, 100.0, RUN_TS),
        (*C, "SOUTHX", SOUTH, UNKNOWN, FEB_1, FEB_1, 1, 5.5, 100.0, RUN_TS),
        (*Z, UNKNOWN, UNKNOWN, UNKNOWN, FEB_1, FEB_1, 1, 3.0, 100.0, RUN_TS),
    ],
    "ticker_kpis": [
        ("A", 12.1, 51.25, 15.0, 2.0, "Buy"),
        ("B", 16.0, -20.0, -10.0, 4.0001, "Sell"),
        ("C", 5.5, 10.0, 10.0, 2.0, "Buy"),
        ("Z", 3.0, None, -50.0, None, EARLY),
    ],
    "indicator_series": [
        *[
            ("A", JAN_30, "close", 10.0),
            ("A", JAN_31, "close", 11.0),
            ("A", FEB_1, "close", 12.1),
        ],
        *[("B", JAN_30, "close", 20.0), ("B", JAN_31, "close", 16.0)],
        *[("C", FEB_1, "close", 5.5), ("Z", FEB_1, "close", 3.0)],
        *[("A", JAN_31, "rsi_14", 60.0), ("A", JAN_31, "volatility_21", 1.5)],
        *[("A", FEB_1, "rsi_14", 75.0), ("A", FEB_1, "volatility_21", 2.0)],
        *[("B", JAN_30, "rsi_14", 55.0), ("B", JAN_30, "volatility_21", 3.5)],
        *[("B", JAN_31, "rsi_14", 40.0), ("B", JAN_31, "volatility_21", 4.0001)],
        *[("C", FEB_1, "rsi_14", 80.0), ("C", FEB_1, "volatility_21", 2.0)],
    ],
    "return_histogram": [
        *[("A", 10.0, 2), ("A", 25.0, 1), ("B", -20.0, 1), ("B", 0.0, 1)],
        *[("C", 10.0, 1), ("Z", -50.0, 1)],
    ],
    "current_signal_streak": [
        ("A", "Buy", JAN_31, 2),
        ("B", "Sell", JAN_31, 1),
        ("C", "Buy", FEB_1, 1),
        ("Z", EARLY, FEB_1, 1),
    ],
    "market_leaders": [
        ("country", NORTH, "cumulative_return_pct", "A", 51.25),
        ("country", NORTH, "volatility_21", "B", 4.0001),
        ("country", SOUTH, "cumulative_return_pct", "C", 10.0),
        ("country", SOUTH, "volatility_21", "C", 2.0),
        ("overall", "All", "cumulative_return_pct", "A", 51.25),
        ("overall", "All", "volatility_21", "B", 4.0001),
    ],
    "sector_insights": [
        (NORTH, "Lending", 2, 1, 15.63, 3.0001),
        (SOUTH, UNKNOWN, 1, 1, 10.0, 2.0),
        (UNKNOWN, UNKNOWN, 1, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    rows = [
        make_bar(*row[:3], **dict(zip(INDICATOR_COLUMNS.split(), row[3:], strict=True)))
        for row in PRICES
    ]
    south_listing = make_listing("C", exchange="SOUTHX", country=SOUTH, sector=None)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    features = make_df(spark, schemas.FEATURES, rows)
    run_load(
        warehouse, features, make_universe_df(spark, "A", "B", south_listing), RUN_TS
    )
    return warehouse.published()


def collect_in_order(df):
    return [tuple(row) for row in df.collect()]


def test_standard_reports_match_expected_rows_and_order(snapshot):
    actual = {
        name: collect_in_order(build_report())
        for name, build_report in standard_reports(snapshot).items()
    }
    for name in ("country_returns", "country_volatility"):
        actual[name].sort()
    assert actual == EXPECTED_REPORTS


def test_dashboard_tables_match_expected_rows(spark, snapshot, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path))
    tables = dashboard.publish(snapshot).collect()
    assert len(tables) == 17
    for page, dataset, n_rows in tables:
        expected = in_order((EXPECTED_REPORTS | EXPECTED_DATASETS)[dataset])
        assert (collect_sorted_rows(dashboard.read(page, dataset)), n_rows) == (
            expected,
            len(expected),
        )


def test_published_reports_match_standalone_queries(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path)
    publish_reports(create_loaded_warehouse(spark, input_dir).published(), output_dir)
    for name in EXPECTED_REPORTS:
        expected = getattr(reporting, name)(spark, input_dir)
        actual = read_published(spark, output_dir, name)
        assert (actual.dtypes, collect_sorted_rows(actual)) == (
            expected.dtypes,
            collect_sorted_rows(expected),
        )


def test_load_summary_statistics(snapshot):
    prices = snapshot.prices
    assert (
        collect_in_order(reports.signal_distribution(prices))
        == EXPECTED_DATASETS["signal_distribution"]
    )
    zones = collect_in_order(reports.rsi_zone_distribution(prices))
    assert zones == [(HIGH, 2), ("Overbought", 2), (LOW, 1)]
    assert collect_in_order(
        quality.compute_ticker_coverage(prices.union(prices.filter("ticker = 'C'")))
    ) == [
        ("A", 3, 3, JAN_30, FEB_1),
        ("B", 2, 2, JAN_30, JAN_31),
        ("C", 2, 1, FEB_1, FEB_1),
        ("Z", 1, 1, FEB_1, FEB_1),
    ]
    assert collect_in_order(quality.summarize_dataset(prices)) == [
        (7, 4, JAN_30, FEB_1, [*"ABCZ"])
    ]
    preview = collect_in_order(reports.preview_rows(prices, ["ticker", "close"]))
    assert preview == [("A", 10.0), ("A", 11.0), ("A", 12.1), ("B", 20.0), ("B", 16.0)]
    assert collect_sorted_rows(dimensions.metadata_listing(snapshot.metadata)) == [
        ("A", "NORTHX", NORTH, "Lending", 3),
        ("B", "NORTHX", NORTH, "Lending", 2),
        ("C", "SOUTHX", SOUTH, UNKNOWN, 1),
        ("Z", UNKNOWN, UNKNOWN, UNKNOWN, 1),
    ]


def test_market_breadth_and_equal_weighted_index(snapshot):
    assert collect_sorted_rows(
        markets.compute_market_breadth(snapshot.prices, snapshot.metadata)
    ) == [
        (NORTH, JAN_30, 2, 1, 0, 1, 0, 1),
        (NORTH, JAN_31, 2, 1, 1, 1, 1, 1),
        (NORTH, FEB_1, 1, 1, 0, 1, 1, 0),
        (SOUTH, FEB_1, 1, 1, 0, 0, 1, 0),
        (UNKNOWN, FEB_1, 1, 0, 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        markets.market_index(snapshot.prices, snapshot.metadata)
    ) == [
        (NORTH, JAN_31, 2, pytest.approx(-5.0), pytest.approx(95.0)),
        (NORTH, FEB_1, 1, pytest.approx(10.0), pytest.approx(104.5)),
    ]


def test_reconcile_counts_detects_missing_stored_rows(spark, tmp_path, monkeypatch):
    bars = make_bars_df(
        spark,
        [
            *make_bars_from_closes("A", [1.0, 2.0, 3.0]),
            make_bar("A", 2, 3.0),
            make_bar("B", 0, 1.0),
        ],
    )
    assert collect_sorted_rows(reconcile_counts(bars, str(tmp_path))) == [
        (5, 1, 2, 2, 2, True)
    ]
    original_read = VersionedTable.read
    monkeypatch.setattr(
        VersionedTable, "read", lambda table: original_read(table).filter("close < 3")
    )
    assert collect_sorted_rows(reconcile_counts(bars, str(tmp_path))) == [
        (5, 1, 2, 2, 1, False)
    ]


def test_replace_tickers_summarizes_updated_store(spark, tmp_path):
    existing_rows = (
        make_bars_from_closes("A.B", [1.0, 2.0, 3.0])
        + make_bars_from_closes("A_B", [4.0, 0.5])
        + make_bars_from_closes("N", [None])
    )
    write_by_ticker(make_bars_df(spark, existing_rows), str(tmp_path))
    updates = make_bars_df(spark, [make_bar("A.B", 9, 7.25), make_bar("NEW", 1, 1.0)])
    assert collect_sorted_rows(replace_tickers(updates, str(tmp_path))) == [
        ("A.B", "A_B", True, 1, day(9), day(9), 7.25),
        ("A_B", "A_B", False, 2, day(0), day(1), 4.5),
        ("N", "N", False, 1, day(0), day(0), None),
        ("NEW", "NEW", True, 1, day(1), day(1), 1.0),
    ]


def test_readers_see_previous_snapshot_until_crashed_refresh_is_retried(
    spark, tmp_path
):
    new_quotes = [
        make_quote("A", n, 20.0 + n, extracted_at=datetime(2024, 10, 1, 5))
        for n in range(4)
    ]
    quotes = make_quotes_df(
        spark, [make_quote("A", 0, 10.0), make_quote("A", 1, 11.0), *new_quotes]
    )
    previous_state = ("A", 1, day(1), 11.0, 1, datetime(2024, 9, 30, 6))
    assert collect_sorted_rows(
        run_recovery_drill(quotes, make_universe_df(spark, "A"), str(tmp_path), AS_OF)
    ) == [
        ("before", *previous_state),
        ("restarted", "A", 3, day(3), 23.0, 3, RUN_TS),
        ("stopped", *previous_state),
    ]
