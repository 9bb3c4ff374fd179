import random
from itertools import pairwise

import pytest

from barlytics import schemas
from barlytics.operators import audit, feed
from barlytics.queries.catalog import sql_for
from barlytics.sources.inputs import InputTables
from tests.support import (
    make_audit_row,
    make_bar,
    make_bars_df,
    day,
    make_df,
    hours_after_fetch,
    make_listing,
    get_executed_plan,
    make_quote,
    make_quotes_df,
    collect_sorted_rows,
    run_sql,
    settings,
    arrow_to_tuples,
    make_universe_df,
)


def test_exchange_holiday_does_not_split_gap(spark):
    days_by_ticker = {"FULL": [0, 1, 3, 4, 5], "GAPPY": [0, 0, 4], "ABROAD": [2]}
    bars = make_bars_df(
        spark,
        [
            make_bar(ticker, n, None)
            for ticker in days_by_ticker
            for n in days_by_ticker[ticker]
        ],
    )
    universe = make_universe_df(
        spark, "FULL", "GAPPY", make_listing("ABROAD", exchange="SOUTHX")
    )
    gaps = feed.missing_sessions(bars, universe)
    assert collect_sorted_rows(gaps) == [("GAPPY", "NORTHX", day(1), day(3), 2)]


def test_staleness_counts_sessions_on_listing_exchange(spark):
    days_by_ticker = {"LIVE": [0, 5, 9], "STALE": [0], "ABROAD": [2], "UNLISTED": [0]}
    bars = make_bars_df(
        spark,
        [
            make_bar(ticker, n, 1.0)
            for ticker in days_by_ticker
            for n in days_by_ticker[ticker]
        ],
    )
    universe = make_universe_df(
        spark, "LIVE", "STALE", make_listing("ABROAD", exchange="SOUTHX")
    )
    assert collect_sorted_rows(feed.stale_tickers(bars, universe)) == [
        ("STALE", "NORTHX", day(0), 2)
    ]


@pytest.mark.parametrize("copies, hot", [(2, False), (50, True)])
def test_detects_restatements_within_and_across_hours(spark, copies, hot):
    rng = random.Random(0)
    timestamps = [
        hours_after_fetch(minute / 60)
        for minute in sorted(rng.sample(range(6_000), 300))
    ]
    versions = [(ts, rng.choice([1.0, 1.0, 1.0, 2.0, None])) for ts in timestamps]
    rows = [make_quote("A", 0, close, extracted_at=ts) for ts, close in versions]
    restated_df = feed.restated_closes(make_quotes_df(spark, rows * copies))
    assert ("_hour" in get_executed_plan(restated_df)) == hot
    columns = ("previous_extracted_at", "old_close", "extracted_at", "new_close")
    assert collect_sorted_rows(restated_df, *columns) == [
        (*old, *new) for old, new in pairwise(versions) if old[1] != new[1]
    ]


def test_approx_coverage_is_within_tolerance_of_exact_counts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_counts = run_sql(data_dir, sql_for("exact_feed_coverage"))
    assert collect_sorted_rows(
        feed.approx_feed_coverage(InputTables(spark, data_dir).quotes())
    ) == [
        (
            fetch_day,
            row_count,
            pytest.approx(ticker_count, rel=0.03),
            pytest.approx(bar_count, rel=0.03),
        )
        for fetch_day, row_count, ticker_count, bar_count in arrow_to_tuples(
            exact_counts
        )
    ]


def test_empty_feed_coverage_includes_total_row(spark):
    assert collect_sorted_rows(
        feed.approx_feed_coverage(make_quotes_df(spark, []))
    ) == [("All", 0, 0, 0)]


def test_tickers_are_parsed_only_from_json_string_arrays(spark):
    # Synthetic ticker lists, deliberately malformed.
    malformed_lists = [
        '["A"',
        '["A"] x',
        '["A", 1]',
        '["A", null]',
        "['A']",
        '"A"',
        '[["A"]]',
        '["A",]',
    ]
    runs = [
        make_audit_row(20 + n, "FAILED", text) for n, text in enumerate(malformed_lists)
    ] + [
        make_audit_row(0, "FAILED", None),
        make_audit_row(1, "FAILED", '["A", "B"]'),
        make_audit_row(2, "SUCCESS", ' [ "A" , "A", "\\"" ] '),
        make_audit_row(3, "success", '["\\u0041"]'),
    ]
    audit_log = make_df(spark, schemas.AUDIT_LOG, runs)
    assert collect_sorted_rows(
        audit.load_freshness(audit_log, make_universe_df(spark, "A", "B", "C"))
    ) == [
        ("A", 1, 2, hours_after_fetch(2), 1),
        ("B", 0, None, None, 1),
        ("C", 0, None, None, 0),
    ]


def test_detects_cross_partition_and_ongoing_outages(spark):
    statuses = ["FAILED"] * 70 + ["SUCCESS"] * 20 + ["ABORTED"] * 10
    runs = [
        make_audit_row(3 * n, status, notes=f"error {n}")
        for n, status in enumerate(statuses)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert collect_sorted_rows(
            audit.load_outages(make_df(spark, schemas.AUDIT_LOG, runs))
        ) == [
            (0, 207, 70, hours_after_fetch(0), hours_after_fetch(210), "error 0"),
            (270, 297, 10, hours_after_fetch(270), None, "error 90"),
        ]
