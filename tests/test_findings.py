"""Test that every job writes the full list of violations for each data quality check."""

import pytest

from barlytics.plans.extract import run_extract
from barlytics.plans.findings import read_warnings
from barlytics.plans.refresh import refresh_tables
from barlytics.plans.transform import run_file_transform, run_transform
from barlytics.sources.csv_files import read_by_ticker
from barlytics.sources.warehouse import Warehouse
from tests.support import (
    AS_OF,
    CSV_HEADER,
    RUN_TS,
    make_bar,
    make_bars_df,
    day,
    make_bar_files_df,
    make_quote,
    make_quotes_df,
    collect_sorted_rows,
    read_findings,
    make_universe_df,
    make_upload,
)

INVALID_PRICE_TICKERS = [f"T{n:02d}" for n in range(30)]
SILENT = [f"S{n:02d}" for n in range(30)]
CLOSES = [
    *[
        (ticker, offset, close)
        for ticker in INVALID_PRICE_TICKERS
        for offset, close in enumerate([2.0, -1.0])
    ],
    *[("SOUND", offset, 5.0) for offset in range(51)],
]


def transform_archive(spark, output):
    run_transform(
        make_bars_df(spark, [make_bar(*row) for row in CLOSES]),
        make_universe_df(spark),
        output,
        RUN_TS,
    )
    return output


def transform_files(spark, output):
    lines = [
        f"{ticker},Acme,{day(offset)},1,1,1,{close},5"
        for ticker, offset, close in CLOSES
    ]
    files = make_bar_files_df(spark, make_upload(1, "\n".join([CSV_HEADER, *lines])))
    run_file_transform(files, make_universe_df(spark), output, RUN_TS)
    return output


def refresh(spark, location):
    quotes = make_quotes_df(spark, [make_quote(*row) for row in CLOSES])
    universe = make_universe_df(spark, "SOUND", *INVALID_PRICE_TICKERS, *SILENT)
    findings_dir = refresh_tables(
        Warehouse(spark, location), quotes, universe, AS_OF
    ).findings
    failed_df = read_findings(spark, findings_dir, "status").filter("status = 'FAILED'")
    assert collect_sorted_rows(failed_df, "ticker") == [(ticker,) for ticker in SILENT]
    return findings_dir


@pytest.mark.parametrize("job", [transform_archive, transform_files, refresh])
def test_job_writes_all_quality_violations(spark, tmp_path, caplog, job):
    findings_dir = job(spark, str(tmp_path))
    for name in ("nonpositive_closes", "thin_series"):
        assert collect_sorted_rows(read_findings(spark, findings_dir, name)) == [
            (ticker, "1") for ticker in INVALID_PRICE_TICKERS
        ]
        assert f"{name}: 30, listed in {tmp_path}" in caplog.text


def test_warning_counts_include_duplicates_and_null_keys(spark, tmp_path):
    # Synthetic file whose last four rows deliberately lack a ticker or a valid date.
    valid_lines = [f" A ,Acme,{day(offset)},1,1,1,2,5" for offset in range(14)]
    duplicate_lines = [f" A ,Acme,{day(14)},,1,1,0,5", f" A ,Acme,{day(14)},1,1,1,0,5"]
    null_key_lines = [f",Acme,{day(0)},1,1,1,-1,5"] * 2 + [
        "B,Acme,never,1,1,1,-1,5"
    ] * 2
    files = make_bar_files_df(
        spark,
        make_upload(
            1, "\n".join([CSV_HEADER, *valid_lines, *duplicate_lines, *null_key_lines])
        ),
    )
    result = run_file_transform(files, make_universe_df(spark), str(tmp_path), RUN_TS)
    assert (result.rows.read, result.rows.written) == (20, 14)
    # One null open in 20 rows is exactly at the 5% threshold, so it is not flagged.
    assert collect_sorted_rows(read_warnings(spark, str(tmp_path))) == [
        ("high_null_column", "date", 2),
        ("high_null_column", "dividends", 20),
        ("high_null_column", "extracted_at", 20),
        ("high_null_column", "stock_splits", 20),
        ("high_null_column", "ticker", 2),
        ("nonpositive_close", " A ", 2),
        ("nonpositive_close", "B", 2),
        ("thin_series", " A ", 14),
    ]


def test_valid_bars_produce_no_warnings(spark, tmp_path):
    rows = [
        make_bar("A", offset, 5.0, dividends=0.0, stock_splits=0.0)
        for offset in range(51)
    ]
    run_transform(
        make_bars_df(spark, rows), make_universe_df(spark), str(tmp_path), RUN_TS
    )
    assert read_warnings(spark, str(tmp_path)).isEmpty()


def test_extract_rerun_overwrites_all_outputs(spark, tmp_path):
    quotes = make_quotes_df(spark, [make_quote("A", 0, 1.0), make_quote("B", 0, 1.0)])
    for tickers in (["A", "B"], ["A", "C"]):
        run_extract(
            quotes, make_universe_df(spark, *tickers), str(tmp_path), AS_OF, RUN_TS
        )
    assert collect_sorted_rows(read_by_ticker(spark, str(tmp_path)), "ticker") == [
        ("A",)
    ]
    assert collect_sorted_rows(
        read_findings(spark, tmp_path, "combined"), "ticker"
    ) == [("A",)]
    statuses = collect_sorted_rows(
        read_findings(spark, tmp_path, "status"), "ticker", "status"
    )
    assert statuses == [("A", "SUCCESS"), ("C", "FAILED")]
