"""Test that each refresh and load writes a run report and preserves earlier reports."""

import pytest

from barlytics import schemas
from barlytics.errors import DataQualityError
from barlytics.plans.drill import SimulatedCrash
from barlytics.plans.load import run_load
from barlytics.plans.refresh import try_refresh
from barlytics.sources.warehouse import LOAD_REPORT, REFRESH_REPORT, Warehouse
from tests.support import (
    AS_OF,
    RUN_TS,
    day,
    make_quote,
    make_quotes_df,
    collect_sorted_rows,
    make_universe_df,
)

SOUND = [make_quote("LONG", day_offset, 5.0) for day_offset in range(51)]
SHORT = [
    make_quote("SHORT", 0, 2.0),
    make_quote("SHORT", 1, -1.0),
    make_quote("SHORT", 2, None),
]


def refresh_with_quotes(warehouse, quotes):
    universe = make_universe_df(warehouse.spark, "LONG", "SHORT", "SILENT")
    try_refresh(warehouse, make_quotes_df(warehouse.spark, quotes), universe, AS_OF)


def test_each_refresh_reports_all_tracked_tickers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    duplicate_key_quote = make_quote("SHORT", 0, 3.0, date=f"{day(0)} 16:00:00+05:30")
    base_quotes = [*SOUND, *SHORT, make_quote("UNLISTED", 0, 1.0)]
    for quotes in (base_quotes, [*base_quotes, duplicate_key_quote], SHORT[:1], []):
        refresh_with_quotes(warehouse, quotes)
    no_data_result = ("FAILED", 0, 0, 0, 0, False)
    assert collect_sorted_rows(warehouse.reports(REFRESH_REPORT).drop("as_of")) == [
        (1, "SUCCESS", "LONG", "SUCCESS", 51, 0, 0, 50, False),
        (1, "SUCCESS", "SHORT", "SUCCESS", 3, 1, 0, 1, True),
        (1, "SUCCESS", "SILENT", *no_data_result),
        (2, "FAILED", "LONG", "SUCCESS", 51, 0, 0, 0, False),
        (2, "FAILED", "SHORT", "SUCCESS", 4, 1, 1, 0, False),
        (2, "FAILED", "SILENT", *no_data_result),
        (3, "FAILED", "LONG", *no_data_result),
        (3, "FAILED", "SHORT", "SUCCESS", 1, 0, 0, 0, False),
        (3, "FAILED", "SILENT", *no_data_result),
        *[
            (4, "FAILED", ticker, *no_data_result)
            for ticker in ("LONG", "SHORT", "SILENT")
        ],
    ]
    assert warehouse.published().run_id == 1


def test_report_is_not_visible_if_run_crashes_before_audit_write(spark, tmp_path):
    class CrashingWarehouse(Warehouse):
        def append_audit(self, *args):
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        refresh_with_quotes(CrashingWarehouse(spark, str(tmp_path)), SHORT)
    assert list((tmp_path / "reports").rglob("*.parquet"))
    assert Warehouse(spark, str(tmp_path)).reports(REFRESH_REPORT).isEmpty()


def test_each_successful_load_reports_dropped_columns_and_table_stats(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def load_csv(extra_column, *rows):
        header = ",".join([*schemas.REQUIRED_FEATURE_COLUMNS, "rsi_zone", extra_column])
        lines = [
            f"{t},Acme,{day(n)},1,2,1,2,5,0.5,1,1,1,50,{labels},x"
            for t, n, labels in rows
        ]
        (tmp_path / extra_column).write_text("\n".join([header, *lines]))
        run_load(
            warehouse, str(tmp_path / extra_column), make_universe_df(spark), RUN_TS
        )

    assert warehouse.reports(LOAD_REPORT).isEmpty()
    load_csv(
        "Remark",
        ("A", 0, "Buy,"),
        ("A", 4, "Buy,Oversold"),
        ("Buy", 2, "Sell,Oversold"),
    )
    with pytest.raises(DataQualityError):
        load_csv("Twice", ("A", 0, "Buy,"), ("A", 0, "Buy,"))
    load_csv("Desk", ("C", 1, "Hold,"))
    assert collect_sorted_rows(warehouse.reports(LOAD_REPORT).drop("run_status")) == [
        (1, "dropped_column", "Remark", None, None, None),
        (1, "rsi_zone", "Oversold", 2, None, None),
        (1, "signal", "Buy", 2, None, None),
        (1, "signal", "Sell", 1, None, None),
        (1, "table", "stock_metadata", 2, None, None),
        (1, "table", "stock_prices", 3, None, None),
        (1, "ticker", "A", 2, day(0), day(4)),
        (1, "ticker", "Buy", 1, day(2), day(2)),
        (3, "dropped_column", "Desk", None, None, None),
        (3, "signal", "Hold", 1, None, None),
        (3, "table", "stock_metadata", 1, None, None),
        (3, "table", "stock_prices", 1, None, None),
        (3, "ticker", "C", 1, day(1), day(1)),
    ]
