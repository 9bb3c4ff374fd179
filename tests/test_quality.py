import pytest

from barlytics.errors import DataQualityError
from barlytics.operators import quality
from barlytics.operators.indicators import add_daily_return, drop_warmup
from tests.support import (
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    day,
    hours_after_fetch,
    collect_sorted_rows,
)


def test_missing_columns_are_fatal_and_other_checks_still_run(spark):
    findings = quality.validate_bars(
        make_bars_df(spark, make_bars_from_closes("A", [1.0])).drop("close", "low")
    )
    assert collect_sorted_rows(findings) == [
        ("empty_input", "fatal", 0),
        ("high_null_columns", "warning", 2),
        ("missing_columns", "fatal", 2),
        ("nonpositive_close", "warning", 0),
    ]
    with pytest.raises(DataQualityError, match="missing_columns"):
        quality.enforce_checks(findings)


def test_empty_input_is_fatal(spark):
    with pytest.raises(DataQualityError, match="empty_input"):
        quality.enforce_checks(quality.validate_bars(make_bars_df(spark, [])))


def test_warnings_are_logged_without_raising(spark, caplog):
    bars = make_bars_df(spark, make_bars_from_closes("A", [0.0, -1.0, None]))
    findings = quality.enforce_checks(quality.validate_bars(bars))
    assert findings["nonpositive_close"] == 2
    assert "nonpositive_close: 2" in caplog.text


def test_feature_validation_flags_missing_indicators_and_duplicate_keys(spark):
    findings = quality.validate_features(
        make_bars_df(spark, [make_bar("A", 0, 1.0)] * 2)
    )
    counts = dict(collect_sorted_rows(findings, "check_name", "violations"))
    assert (counts["missing_columns"], counts["duplicate_keys"]) == (6, 1)


def test_null_rate_is_flagged_only_above_threshold(spark):
    rows = make_bars_from_closes(
        "FIVE", [None] * 5 + [1.0] * 95
    ) + make_bars_from_closes("SIX", [None] * 6 + [1.0] * 94)
    assert collect_sorted_rows(
        quality.profile_nulls(make_bars_df(spark, rows), ["close"], by=["ticker"])
    ) == [
        ("FIVE", "close", 5, 5.0, False),
        ("SIX", "close", 6, 6.0, True),
    ]


def test_distinguishes_exact_duplicates_from_corrections(spark):
    versions = [
        make_bar("A", 1, 1.0),
        make_bar("A", 1, 2.0, extracted_at=hours_after_fetch(1)),
    ]
    bars = make_bars_df(
        spark, [make_bar("A", 0, 1.0)] * 3 + versions + [make_bar("a", 0, 1.0)]
    )
    assert collect_sorted_rows(quality.duplicate_keys(bars)) == [
        ("A", day(0), 2, 1),
        ("A", day(1), 1, 2),
    ]


def test_short_series_check_flags_50_bars_but_not_51(spark):
    bars = make_bars_df(
        spark,
        make_bars_from_closes("THIN", [1.0] * 50)
        + make_bars_from_closes("ENOUGH", [1.0] * 51),
    )
    assert collect_sorted_rows(
        quality.thin_series(drop_warmup(add_daily_return(bars)))
    ) == [("THIN", 49)]


def test_violations_are_counted_per_constraint(spark):
    rows = [
        *[make_bar("A", 0, None)] * 3,
        make_bar("A", 1, 1.0, company_name="A Ltd "),
        make_bar("B", 0, 1.0, company_name=None, date=None),
        make_bar(None, 0, 1.0),
    ]
    assert dict(
        collect_sorted_rows(
            quality.find_constraint_violations(make_bars_df(spark, rows))
        )
    ) == {
        "ticker_not_null": 1,
        "company_name_not_null": 1,
        "date_not_null": 1,
        "close_not_null": 3,
        "ticker_date_unique": 2,
        "metadata_ticker_unique": 1,
    }


def test_inconsistent_bar_is_reported_once_per_violated_rule(spark):
    rows = [
        make_bar("A", 0, 5.0),
        make_bar("A", 1, None),
        make_bar("A", 2, 500.0, open=5.0, low=None, high=6.0),
    ]
    violations = quality.find_inconsistent_bars(
        make_bars_df(spark, [*rows, make_bar("B", 0, 1.0, low=2.0)])
    )
    assert collect_sorted_rows(violations, "ticker", "rule") == [
        ("A", "close_outside_range"),
        ("B", "close_outside_range"),
        ("B", "high_below_low"),
        ("B", "open_outside_range"),
    ]
