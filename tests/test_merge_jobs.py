import random

import pytest

from barlytics.operators.indicators import drop_warmup, enrich_bars
from barlytics.operators.series import build_daily_series
from barlytics.plans.merge import BarHistory, FeatureStore
from tests.odd_tables import generate_random_walk
from tests.support import (
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    day,
    hours_after_fetch,
    make_quote,
    make_quotes_df,
    collect_sorted_rows,
    count_stored_rows,
)


def test_upsert_updates_only_from_newer_quotes_and_is_idempotent(spark, tmp_path):
    history = BarHistory(spark, str(tmp_path))
    history.rebuild(
        make_bars_df(
            spark, [make_bar("A", -900, 0.5), *make_bars_from_closes("A", [1.0, 2.0])]
        )
    )
    quotes = make_quotes_df(
        spark,
        [
            make_quote("A", 0, 9.0),
            make_quote("A", 1, None, extracted_at=hours_after_fetch(1)),
            make_quote("A", 2, 3.0, date=str(day(2))),
            make_quote("A", 2, 4.0),
        ],
    )
    history.upsert(quotes)
    assert collect_sorted_rows(history.read(), "date", "close", "action") == [
        (day(-900), 0.5, "kept"),
        (day(0), 1.0, "kept"),
        (day(1), None, "updated"),
        (day(2), 4.0, "inserted"),
    ]
    first_upsert_rows = collect_sorted_rows(history.read().drop("action"))
    history.upsert(quotes)
    assert collect_sorted_rows(history.read()) == [
        (*row, "kept") for row in first_upsert_rows
    ]


def test_incremental_update_with_late_bars_matches_full_rebuild(spark, tmp_path):
    rng = random.Random(0)
    initial_bars = make_bars_from_closes(
        "A", generate_random_walk(rng, 70)
    ) + make_bars_from_closes("UNTOUCHED", generate_random_walk(rng, 70))
    late_bars = [
        make_bar("A", -1, 50.0, extracted_at=hours_after_fetch(1)),
        make_bar("A", 30, None, extracted_at=hours_after_fetch(1)),
        make_bar("A", 60, 1.0, extracted_at=hours_after_fetch(-1)),
        *make_bars_from_closes("NEW", [1.0, 2.0]),
    ]
    store = FeatureStore(spark, str(tmp_path))
    store.rebuild(make_bars_df(spark, initial_bars))
    changes = store.apply(make_bars_df(spark, late_bars))

    assert collect_sorted_rows(
        changes.filter("change != 'updated'"), "ticker", "date", "change"
    ) == [
        ("A", day(0), "inserted"),
        ("A", day(30), "deleted"),
        ("A", day(31), "deleted"),
        ("NEW", day(1), "inserted"),
    ]
    assert (
        collect_sorted_rows(changes.filter("change = 'updated'"), "ticker")
        == [("A",)] * 67
    )
    assert store.apply(make_bars_df(spark, late_bars)).count() == 0
    rebuilt_df = drop_warmup(
        enrich_bars(build_daily_series(make_bars_df(spark, initial_bars + late_bars)))
    )
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(rebuilt_df)


@pytest.mark.parametrize("tickers", [50, 500])
def test_late_bars_rewrite_only_affected_rows(spark, tmp_path, tickers):
    store = FeatureStore(spark, str(tmp_path))
    initial_bars = [
        make_bar(f"T{n}", offset, 1.0) for n in range(tickers) for offset in range(9)
    ]
    store.rebuild(make_bars_df(spark, initial_bars))
    late_bars = [
        make_bar(f"T{n}", 7, 2.0, extracted_at=hours_after_fetch(1)) for n in range(30)
    ]
    assert store.apply(make_bars_df(spark, late_bars)).count() == 60
    assert count_stored_rows(tmp_path) == 9 * tickers + 60
