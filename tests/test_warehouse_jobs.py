import uuid
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from barlytics import schemas
from barlytics.errors import DataQualityError
from barlytics.operators.audit import load_freshness
from barlytics.operators.lookups import filter_prices
from barlytics.plans.drill import CrashingWarehouse, SimulatedCrash
from barlytics.plans.load import run_load
from barlytics.plans.publish import Dashboard, publish_reports, read_published
from barlytics.plans.refresh import refresh_days, refresh_tables
from barlytics.sources.warehouse import PRICES, Snapshot, Warehouse
from tests.support import (
    AS_OF,
    RUN_TS,
    make_audit_row,
    make_bar,
    make_bars_from_closes,
    day,
    make_df,
    make_quote,
    make_quotes_df,
    collect_sorted_rows,
    settings,
    make_universe_df,
)

VALID_BARS = make_bars_from_closes(
    "A", [1.0, 2.0], signal="Buy", daily_return_pct=1.0
) + make_bars_from_closes("B", [3.0])


def load(warehouse, source, **options):
    features = (
        make_df(warehouse.spark, schemas.FEATURES, source)
        if isinstance(source, list)
        else source
    )
    return run_load(
        warehouse, features, make_universe_df(warehouse.spark, "A"), RUN_TS, **options
    )


def get_latest_audit_row(warehouse):
    return warehouse.audit_log().orderBy("run_id").tail(1)[0]


def assert_valid_load_intact(warehouse):
    snapshot = warehouse.published()
    assert collect_sorted_rows(snapshot.prices, "close") == [(1.0,), (2.0,), (3.0,)]
    assert collect_sorted_rows(snapshot.metadata, "ticker", "total_records") == [
        ("A", 2),
        ("B", 1),
    ]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    load(Warehouse(spark, path), VALID_BARS)
    return path


@pytest.fixture
def loaded(spark, location):
    return Warehouse(spark, location)


def test_reload_replaces_both_tables_and_appends_one_audit_row(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        warehouse.create_tables(
            make_df(spark, schemas.AUDIT_LOG, [make_audit_row(40, "SUCCESS")])
        )
    assert warehouse.published().prices.count() == 0
    load(warehouse, make_bars_from_closes("OLD", [9.0]))
    load(warehouse, VALID_BARS)
    assert_valid_load_intact(warehouse)
    assert collect_sorted_rows(
        warehouse.audit_log(), "run_id", "rows_loaded", "tickers"
    ) == [
        (40, None, None),
        (41, 1, '["OLD"]'),
        (42, 3, '["A","B"]'),
    ]
    assert warehouse.superseded_folders() == [str(tmp_path / "loads" / "41")]


@pytest.mark.parametrize(
    "rows, cause",
    [
        ([], "empty_input"),
        ([make_bar("X", 0, None)], "close_not_null"),
        ([make_bar(None, 0, 1.0)], "ticker_not_null"),
        ([make_bar("X", 0, 1.0)] * 2, "ticker_date_unique"),
        (
            [make_bar("X", 0, 1.0), make_bar("X", 1, 1.0, company_name="Renamed")],
            "metadata_ticker_unique",
        ),
        ("/nowhere/features.csv", "No CSV file"),
    ],
)
def test_rejected_load_is_audited_and_leaves_tables_unchanged(loaded, rows, cause):
    with pytest.raises(DataQualityError, match=cause):
        load(loaded, rows, allow_renames=False)
    audit_row = get_latest_audit_row(loaded)
    assert (audit_row.status, audit_row.rows_loaded) == (
        "FAILED",
        0,
    ) and cause in audit_row.notes
    assert loaded.status.last()["failed_phase"] == "load"
    assert_valid_load_intact(loaded)


def test_audit_log_from_loads_reports_freshness_for_every_ticker(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    tickers = [f'T"{n:04d}' for n in range(3000)]
    load(warehouse, [make_bar(ticker, 0, 1.0) for ticker in tickers])
    load(warehouse, make_bars_from_closes(tickers[0], [1.0]))
    freshness = load_freshness(
        warehouse.audit_log(), make_universe_df(spark, *tickers, "UNSEEN")
    )
    assert collect_sorted_rows(
        freshness, "ticker", "successes", "last_success_run_id"
    ) == [
        (tickers[0], 2, 2),
        *[(ticker, 1, 1) for ticker in tickers[1:]],
        ("UNSEEN", 0, None),
    ]


def test_price_files_are_sorted_for_lookups(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load(warehouse, make_df(spark, schemas.FEATURES, reversed(VALID_BARS)).coalesce(1))
    assert [row.close for row in warehouse.published().prices.collect()] == [
        1.0,
        2.0,
        3.0,
    ]


def get_scan_metrics(df):
    """Run the query and return the counts of result rows, files scanned and rows scanned."""
    result_count = len(df.collect())
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return (
        result_count,
        metrics.apply("numFiles").value(),
        metrics.apply("numOutputRows").value(),
    )


def test_date_filter_prunes_by_month_and_ticker_filter_skips_pages(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load(
        warehouse,
        [
            make_bar(f"T{n:03d}", day_offset, 1.0)
            for n in range(400)
            for day_offset in range(91)
        ],
    )
    prices = warehouse.published().prices
    assert get_scan_metrics(filter_prices(prices, start=day(40), end=day(40))) == (
        400,
        1,
        400 * 29,
    )
    assert get_scan_metrics(filter_prices(prices, start=day(59)))[:2] == (400 * 32, 2)
    result_count, _, scanned_count = get_scan_metrics(
        filter_prices(prices, tickers=["T123"])
    )
    assert result_count == 91 and scanned_count < prices.count() / 8


# Synthetic feature files. Every data line after the first is intentionally malformed.
FEATURE_HEADER = ",".join([*schemas.REQUIRED_FEATURE_COLUMNS, "Remark"])
FEATURE_LINE = "X,X Ltd,2024-01-02,1,2,1,12.5,1204,0.5,1,1,1,50,Buy,fine"


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "line, cause",
    [
        (FEATURE_LINE.replace("1204", "1,204"), "wrong number of fields"),
        (FEATURE_LINE.partition(".5")[0], "wrong number of fields"),
        (
            FEATURE_LINE.replace("12.5", "inf").replace("-01-02", ""),
            "date_not.*close_not_null",
        ),
    ],
)
def test_malformed_csv_line_fails_load(loaded, tmp_path, line, cause, multiline):
    (tmp_path / "features.csv").write_text(
        f"{FEATURE_HEADER}\n{FEATURE_LINE}\nY{line}\n"
    )
    with pytest.raises(DataQualityError, match=cause):
        load(loaded, str(tmp_path), multiline=multiline)
    assert get_latest_audit_row(loaded).status == "FAILED"
    assert_valid_load_intact(loaded)


def test_load_reports_dropped_columns_coverage_and_signals(spark, tmp_path):
    lines = [FEATURE_HEADER, *[f"{n}{FEATURE_LINE}" for n in range(60)]]
    (tmp_path / "features.csv").write_text("\n".join(lines))
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        load(warehouse, str(tmp_path / "features.csv"), multiline=False)
    report = warehouse.status.last()["report"]
    assert (report["dropped_columns"], report["tickers"]) == (["Remark"], 60)
    assert (report["first_date"], report["last_date"]) == ("2024-01-02", "2024-01-02")
    assert (report["counts"]["signal Buy"], report["counts"]["signal Sell"]) == (60, 0)


def test_load_fails_on_missing_required_columns(spark, loaded):
    with pytest.raises(DataQualityError, match="rsi_14"):
        load(
            loaded,
            make_df(spark, schemas.FEATURES, VALID_BARS).drop("rsi_14", "dividends"),
        )


def test_load_fails_when_rows_are_missing_on_read_back(spark, location):
    class LossyWarehouse(Warehouse):
        def read(self, run_id, table):
            df = super().read(run_id, table)
            return df.filter("close > 7") if table == PRICES else df

    with pytest.raises(DataQualityError, match="rows_not_read_back"):
        load(LossyWarehouse(spark, location), make_bars_from_closes("X", [7.0, 8.0]))
    assert get_latest_audit_row(Warehouse(spark, location)).tickers == '["X"]'


def test_crashed_run_publishes_nothing_and_run_id_is_not_reused(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load(warehouse, VALID_BARS)
    with pytest.raises(SimulatedCrash):
        load(
            CrashingWarehouse(spark, str(tmp_path)),
            make_bars_from_closes("HALF", [1.0]),
        )
    assert warehouse.read(2, PRICES).count() == 1
    assert warehouse.status.last()["status"] == "RUNNING"
    assert_valid_load_intact(warehouse)

    load(warehouse, make_bars_from_closes("WHOLE", [1.0]))
    assert collect_sorted_rows(warehouse.published().prices, "ticker") == [("WHOLE",)]
    assert collect_sorted_rows(warehouse.audit_log(), "run_id", "status") == [
        (1, "SUCCESS"),
        (3, "SUCCESS"),
    ]


def test_catalog_tables_reflect_published_load(spark, tmp_path):
    database = f"markets_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, str(tmp_path), database)
    warehouse.create_tables()
    tables = [
        f"{database}.{name}"
        for name in ("stock_prices", "stock_metadata", "etl_audit_log")
    ]
    assert [spark.table(name).count() for name in tables] == [0, 0, 0]
    load(warehouse, VALID_BARS)
    assert [spark.table(name).count() for name in tables] == [3, 2, 1]


@pytest.mark.parametrize(
    "rows, phase",
    [
        ([make_quote("UNLISTED", 0, 1.0)], "extract"),
        (
            [make_quote("A", 0, None), make_quote("A", 0, None, date=str(day(0)))],
            "transform",
        ),
        ([make_quote("A", 0, 1.0)], "load"),
    ],
)
def test_refresh_stops_at_failed_phase(spark, loaded, rows, phase):
    with pytest.raises(DataQualityError):
        refresh_tables(
            loaded, make_quotes_df(spark, rows), make_universe_df(spark, "A"), AS_OF
        )
    assert (
        loaded.status.last()["failed_phase"]
        == get_latest_audit_row(loaded).phase
        == phase
    )
    assert_valid_load_intact(loaded)


def test_refresh_is_idempotent_except_for_audit_log(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    quotes = make_quotes_df(
        spark, [make_quote("A", n, 10.0 * (n + 1)) for n in range(3)]
    )
    states = []
    for _ in range(2):
        refresh_tables(warehouse, quotes, make_universe_df(spark, "A"), AS_OF)
        snapshot = warehouse.published()
        states.append(
            (
                collect_sorted_rows(snapshot.prices),
                collect_sorted_rows(snapshot.metadata),
            )
        )
    assert states[0] == states[1]
    assert collect_sorted_rows(snapshot.metadata, "total_records", "avg_close") == [
        (2, 25.0)
    ]
    assert collect_sorted_rows(warehouse.audit_log(), "run_id") == [(1,), (2,)]


def test_failed_daily_refresh_does_not_block_next_day(spark, tmp_path):
    extracted_at = datetime(2024, 9, 2)
    quotes = make_quotes_df(
        spark, [make_quote("A", n, 1.0, extracted_at=extracted_at) for n in range(3)]
    )
    run_dates = [date(2024, 9, 2), date(2024, 9, 1)]
    history = refresh_days(
        Warehouse(spark, str(tmp_path)), quotes, make_universe_df(spark, "A"), run_dates
    )
    assert collect_sorted_rows(history) == [
        (1, datetime(2024, 9, 1, 6), "FAILED", 0, 0, 0, None),
        (2, datetime(2024, 9, 2, 6), "SUCCESS", 2, 2, 1, day(2)),
    ]


def test_reports_are_replaced_atomically_and_views_are_queryable(
    spark, loaded, tmp_path
):
    snapshot = loaded.register_views()
    output_dir = str(tmp_path)
    row_counts = dict(collect_sorted_rows(publish_reports(snapshot, output_dir)))
    invalid_snapshot = Snapshot(
        None, snapshot.prices.limit(0).drop("rsi_zone"), snapshot.metadata
    )
    with pytest.raises(AnalysisException):
        publish_reports(invalid_snapshot, output_dir)
    assert {
        name: read_published(spark, output_dir, name).count() for name in row_counts
    } == row_counts
    assert (
        len(row_counts),
        row_counts["top_moves"],
        row_counts["rsi_zone_by_country"],
    ) == (13, 2, 0)
    joined_df = spark.sql(
        "SELECT country FROM stock_prices JOIN stock_metadata USING (ticker)"
    )
    assert collect_sorted_rows(joined_df) == [
        ("Northland",),
        ("Northland",),
        ("Unknown",),
    ]


def test_dashboard_is_readable_after_all_pages_are_written(spark, loaded, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        dashboard.read("overview", "portfolio_kpis")
    tables = dashboard.publish(loaded.published()).collect()
    assert {table.page for table in tables} == {"overview", "single_stock", "markets"}
    assert collect_sorted_rows(dashboard.read("overview", "portfolio_kpis")) == [
        (2, 1, None)
    ]
