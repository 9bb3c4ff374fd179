from barlytics import schemas
from barlytics.operators.adjustment import readjust_history
from barlytics.plans.readjust import run_readjust
from tests.support import (
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    collect_column,
    hours_after_fetch,
    make_quote,
    make_quotes_df,
    collect_sorted_rows,
)


def run_readjustment(spark, bars, quotes):
    return readjust_history(make_bars_df(spark, bars), make_quotes_df(spark, quotes))


def test_back_adjusts_for_split_despite_outlier_quote(spark):
    bars = make_bars_from_closes(
        "A", [None, -8.0, 100.0, 100.0, 100.0, 100.0], volume=101
    )
    quotes = [
        make_quote("A", n, close, volume=202.9)
        for n, close in [(3, 50.0), (4, 50.0), (5, 9e3)]
    ]
    history = run_readjustment(
        spark, bars, [*quotes, make_quote("A", 6, None, volume=None)]
    )
    assert collect_column(history, "close") == [None, -4.0, 50.0, 50.0, 50.0, 9e3, None]
    assert collect_column(history, "volume") == [202] * 6 + [0]
    assert collect_column(history, "source") == ["archive"] * 3 + ["vendor"] * 4
    assert set(collect_sorted_rows(history, "price_factor", "volume_factor")) == {
        (0.5, 2.0)
    }


def test_uses_lower_median_for_even_count_and_truncates_volumes(spark):
    bars = [
        make_bar("A", 0, 1.0, volume=7),
        *make_bars_from_closes("A", [1.0] * 5)[1:],
        make_bar("A", 5, 0.0, volume=0),
    ]
    quotes = [make_quote("A", n, float(n), volume=25.0 * n) for n in range(1, 6)]
    first_row = collect_sorted_rows(
        run_readjustment(spark, bars, quotes),
        "date",
        "close",
        "volume",
        "volume_factor",
    )[0]
    assert first_row[1:] == (2.0, 3, 0.5)


def test_uses_only_latest_version_of_bars_and_quotes(spark):
    later_fetch = {"extracted_at": hours_after_fetch(1)}
    bars = [
        *make_bars_from_closes("A", [8.0, 99.0]),
        *[make_bar("A", 1, 8.0, **later_fetch)] * 2,
    ]
    restated = make_quote("A", 1, 2.0, date="2024-01-02 16:00:00+05:30", **later_fetch)
    quotes = [
        make_quote("A", 0, 77.0),
        make_quote("A", 1, 55.0, **later_fetch),
        restated,
        restated,
    ]
    assert collect_column(run_readjustment(spark, bars, quotes), "close") == [2.0, 2.0]


def test_skips_adjustment_without_overlapping_dates(spark):
    bars = [make_bar("A", 0, 3.0, volume=2**60 + 1), make_bar("B", 0, 4.0)]
    invalid_quote = make_quote(
        "B", 0, 1.0, date="soon", extracted_at=hours_after_fetch(1)
    )
    history = run_readjustment(
        spark, bars, [make_quote("A", 1, 9.0), make_quote("B", 0, 1.0), invalid_quote]
    )
    assert collect_sorted_rows(
        history, "ticker", "source", "close", "volume", "price_factor"
    ) == [
        ("A", "archive", 3.0, 2**60 + 1, None),
        ("A", "vendor", 9.0, 100, None),
        ("B", "archive", 4.0, 100, None),
    ]


def test_readjust_is_idempotent(spark, tmp_path):
    bars = make_bars_df(spark, make_bars_from_closes("A", [8.0, 8.0]))
    quotes = make_quotes_df(spark, [make_quote("A", 1, 2.0)])
    for _ in range(2):
        stored = run_readjust(bars, quotes, str(tmp_path))
        assert stored.schema == schemas.READJUSTED_HISTORY
        assert collect_column(stored, "close") == [2.0, 2.0]
