from datetime import date, timedelta
from pathlib import Path

import pytest

from barlytics import schemas
from barlytics.errors import DataQualityError
from barlytics.operators import ingest
from barlytics.plans.extract import run_extract
from barlytics.sources.files import published
from tests.support import (
    AS_OF,
    RUN_TS,
    make_bar,
    make_bars_df,
    collect_column,
    day,
    hours_after_fetch,
    make_quote,
    make_quotes_df,
    collect_sorted_rows,
    settings,
    make_universe_df,
)

NAN = float("nan")


def extract(spark, rows):
    return ingest.extract_bars(
        make_quotes_df(spark, rows), make_universe_df(spark, "A", "B"), AS_OF, RUN_TS
    )


def test_normalize_columns_keeps_first_match_per_normalized_name(spark):
    raw_df = spark.sql("SELECT 1 `Stock Splits`, 2 `Adj. Close`, 3 CLOSE, 4 Close")
    normalized_df = ingest.normalize_columns(
        raw_df, ["close", "volume", "stock_splits"]
    )
    assert normalized_df.first().asDict() == {"close": 3, "stock_splits": 1}


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_quote_cleaning_is_independent_of_session_time_zone(spark, zone):
    raw_quote = make_quote(
        "A", 5, 1.23456, open=NAN, volume=NAN, dividends=0.123456, stock_splits=2.0
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert collect_sorted_rows(extract(spark, [raw_quote])) == [
            (
                "A",
                "A Ltd",
                day(5),
                None,
                1.2346,
                1.2346,
                1.2346,
                0,
                0.123456,
                2.0,
                RUN_TS,
            )
        ]


def test_partial_or_invalid_dates_parse_to_null(spark):
    texts = ["", "NaT", "2024", "2024-03", "2024-3-5 00:00", " 2024-3-05"]
    rows = [
        make_quote("A", 0, 1.0, date=text)
        for text in [*texts, "2023-02-29", "0000-01-01"]
    ]
    parsed_df = ingest.to_trade_date(make_quotes_df(spark, rows))
    assert set(collect_column(parsed_df, "date")) == {None}


def test_fractional_volume_is_truncated(spark):
    filled_df = ingest.fill_volume(
        make_quotes_df(spark, [make_quote("A", 0, 1.0, volume=99.9)])
    )
    assert collect_column(filled_df, "volume") == [99]


def test_lookback_window_includes_start_and_excludes_as_of(spark):
    rows = [
        make_quote("A", 0, 1.0, date=str(AS_OF - timedelta(days=n)))
        for n in (366, 365, 1, 0)
    ]
    assert collect_column(extract(spark, rows), "date") == [
        date(2023, 10, 2),
        date(2024, 9, 30),
    ]


def test_uses_only_latest_extract_as_of_run_time(spark):
    rows = [
        make_quote("A", 0, 1.0),
        make_quote("A", 1, 2.0, extracted_at=RUN_TS),
        make_quote("A", 2, 3.0, extracted_at=RUN_TS + timedelta(microseconds=1)),
        make_quote("B", 0, 4.0),
        make_quote("B", 0, 5.0, date="NaT", extracted_at=hours_after_fetch(1)),
        make_quote("a", 0, 6.0),
    ]
    assert collect_sorted_rows(extract(spark, rows), "ticker", "close") == [("A", 2.0)]


def test_drops_exact_duplicates_but_keeps_distinct_same_day_quotes(spark):
    rows = [make_quote("A", 0, NAN)] * 3 + [make_quote("A", 0, NAN, date=str(day(0)))]
    assert collect_column(extract(spark, rows), "date") == [day(0)] * 2


def test_unions_feeds_by_column_name(spark):
    bars = make_bars_df(spark, [make_bar("A", 0, 1.0)])
    feeds = [bars.select("ticker", "close"), bars.select("volume", "ticker"), bars]
    union_df = ingest.union_bars(*feeds)
    assert collect_sorted_rows(union_df, "ticker", "close", "volume") == [
        ("A", None, 100),
        ("A", 1.0, None),
        ("A", 1.0, 100),
    ]


def test_extract_reports_status_per_ticker_and_overwrites_output(
    spark, tmp_path: Path, caplog
):
    universe = make_universe_df(spark, "A.NS", "SILENT")
    output_dir = str(tmp_path)
    run_extract(
        make_quotes_df(spark, [make_quote("A.NS", 9, 9.0)]),
        universe,
        output_dir,
        AS_OF,
        RUN_TS,
    )
    quotes = make_quotes_df(
        spark, [make_quote("A.NS", 1, 0.0), make_quote("A.NS", 0, 2.0)]
    )
    result = run_extract(quotes, universe, output_dir, AS_OF, RUN_TS)

    assert [row.close for row in result.bars.collect()] == [2.0, 0.0]
    assert collect_sorted_rows(result.status) == [
        ("A.NS", "SUCCESS", 2, day(0), day(1), 4, 1),
        ("SILENT", "FAILED", 0, None, None, 0, 0),
    ]
    assert (
        "tickers_without_data: 1" in caplog.text
        and "tickers_with_bad_closes: 1" in caplog.text
    )
    [ticker_file] = Path(published(spark, f"{output_dir}/by_ticker")).glob(
        "*/*A_NS/*.csv"
    )
    header, *lines = ticker_file.read_text().splitlines()
    assert header.split(",") == schemas.BARS.names
    assert (
        lines[0] == "A.NS,A.NS Ltd,2024-01-01,2.0,2.0,2.0,2.0,100,,,2024-10-01 06:00:00"
    )

    with pytest.raises(DataQualityError, match="no_ticker_has_data"):
        run_extract(make_quotes_df(spark, []), universe, output_dir, AS_OF, RUN_TS)
    assert result.bars.count() == 2
