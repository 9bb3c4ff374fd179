"""Test that file, task and shuffle sizes stay bounded as the input tables grow."""

import csv

from barlytics import schemas
from barlytics.operators import quality, scaling
from barlytics.plans import load
from barlytics.plans.extract import run_extract
from barlytics.plans.findings import read_warnings
from barlytics.plans.refresh import refresh_tables
from barlytics.plans.transform import run_file_transform, run_transform
from barlytics.sources import bar_files, csv_files
from barlytics.sources.csv_files import read_by_ticker, write_csv
from barlytics.sources.warehouse import PRICES, Warehouse
from tests.support import (
    AS_OF,
    CSV_HEADER,
    RUN_TS,
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    collect_column,
    day,
    make_bar_files_df,
    make_quote,
    make_quotes_df,
    collect_sorted_rows,
    read_findings,
    settings,
    make_universe_df,
    make_upload,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def count_files_per_month(location):
    month_dirs = (location / "loads" / "1" / PRICES).glob("month=*")
    return {
        month_dir.name.removeprefix("month="): len(list(month_dir.glob("part-*")))
        for month_dir in month_dirs
    }


def read_keys_per_part_file(location, name):
    parts = sorted(location.glob(f"*/{name}/*.csv"))
    readers = [csv.DictReader(part.read_text().splitlines()) for part in parts]
    return [[(row["ticker"], row["date"]) for row in reader] for reader in readers]


def test_large_load_repartitions_only_sparse_months(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(load, "LARGE_CSV_BYTES", 0)
    day_offsets = [-400, -399, *range(31)]
    bars = make_bars_df(
        spark,
        [
            make_bar(f"T{n}", offset, n + 1.0)
            for n in range(600)
            for offset in day_offsets
        ],
    )
    with settings(spark, NO_COALESCE_CONF):
        result = run_transform(
            bars, make_universe_df(spark), f"{tmp_path}/csv", RUN_TS, compress=True
        )
    warehouse = Warehouse(spark, str(tmp_path))
    load.run_load(warehouse, result.path, make_universe_df(spark), RUN_TS)
    file_counts = count_files_per_month(tmp_path)
    assert file_counts.pop("2024-01") > 1 and file_counts == {"2022-11": 1}
    assert all(name.endswith(".csv.gz") for name in result.features.inputFiles())
    columns = [name for name in schemas.PRICES.names if name != "loaded_at"]
    assert collect_sorted_rows(
        warehouse.published().prices, *columns
    ) == collect_sorted_rows(result.features, *columns)


def test_bitmap_duplicate_key_count_is_exact(spark):
    day_offsets = [*range(-19_800, -19_650), *range(130)]
    rows = [
        make_bar(ticker, offset, 1.0)
        for ticker in ("A", "B", None)
        for offset in day_offsets
    ]
    bars = make_bars_df(
        spark, [*rows, *rows[::3], *rows[::7], *[make_bar("A", 0, 1.0, date=None)] * 2]
    )
    expected = bars.agg(quality.count_duplicates(schemas.BAR_KEY)).first()[0]
    assert quality.count_duplicate_bars(bars) == expected == 187 + 80


def test_large_partition_is_split_into_bounded_ordered_part_files(spark, tmp_path):
    write_csv(spark.range(450_000, numPartitions=1), f"{tmp_path}/csv")
    parts = [part.read_text().split() for part in sorted(tmp_path.glob("csv/*.csv"))]
    assert [len(part) - 1 for part in parts] == [200_000, 200_000, 50_000]
    assert {part[0] for part in parts} == {"id"}
    assert [int(line) for part in parts for line in part[1:]] == list(range(450_000))


def test_features_from_one_task_round_trip_across_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_PART_ROWS", 20)
    bars = make_bars_df(
        spark,
        make_bars_from_closes(
            "A", [n + 1.0 for n in range(61)], company_name="two\nlines"
        ),
    )
    features = run_transform(
        bars, make_universe_df(spark), str(tmp_path), RUN_TS
    ).features
    assert len(features.inputFiles()) == 3
    assert collect_column(features, "close") == [n + 2.0 for n in range(60)]
    assert set(collect_column(features, "company_name")) == {"two\nlines"}


def test_short_series_check_counts_rows_across_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_PART_ROWS", 20)
    bars = make_bars_df(
        spark,
        make_bars_from_closes("LONG", [1.0] * 51)
        + make_bars_from_closes("THIN", [1.0] * 50),
    )
    features = run_transform(
        bars, make_universe_df(spark), str(tmp_path), RUN_TS
    ).features
    short_series_df = read_warnings(spark, str(tmp_path)).filter(
        "finding = 'thin_series'"
    )
    assert len(features.inputFiles()) >= 5
    assert collect_sorted_rows(short_series_df, "subject", "n_rows") == [("THIN", 49)]


def test_extract_writes_one_file_per_ticker_without_sidecar_files(spark, tmp_path):
    tickers = [f"T{n}.X" for n in range(100)]
    quotes = make_quotes_df(
        spark, [make_quote(ticker, n, 1.5) for ticker in tickers for n in range(3)]
    )
    result = run_extract(
        quotes, make_universe_df(spark, *tickers), str(tmp_path), AS_OF, RUN_TS
    )
    partition_dirs = [file.parent.name for file in tmp_path.glob("*/by_ticker/*/*/*")]
    assert sorted(partition_dirs) == sorted(f"file_key=T{n}_X" for n in range(100))
    assert collect_sorted_rows(
        read_by_ticker(spark, str(tmp_path))
    ) == collect_sorted_rows(result.bars)


def test_large_refresh_writes_dense_months_without_shuffle(spark, tmp_path):
    tickers = [f"T{n}" for n in range(600)]
    quotes = make_quotes_df(
        spark, [make_quote(ticker, n, 1.0) for ticker in tickers for n in range(32)]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with settings(spark, NO_COALESCE_CONF):
        result = refresh_tables(
            warehouse, quotes, make_universe_df(spark, *tickers), AS_OF
        )
    file_counts = count_files_per_month(tmp_path)
    assert file_counts.pop("2024-01") > 1 and file_counts == {"2024-02": 1}
    monthly_counts = warehouse.published().prices.groupBy("month").count()
    assert collect_sorted_rows(monthly_counts) == [
        ("2024-01", 600 * 30),
        ("2024-02", 600),
    ]
    assert result.rows_loaded == 600 * 31


def test_task_count_scales_with_archive_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_RANGE", 50, raising=False)
    tickers = [f"T{n:03d}" for n in range(100)]
    bars = make_bars_df(
        spark,
        [make_bar(ticker, n, 1.0) for n in range(5) for ticker in reversed(tickers)],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        result = run_transform(bars, make_universe_df(spark), str(tmp_path), RUN_TS)
    parts = read_keys_per_part_file(tmp_path, "features")
    assert max(map(len, parts)) <= 50
    assert sum(parts, []) == [
        (ticker, str(day(n))) for ticker in tickers for n in range(1, 5)
    ]
    assert (result.rows.written, result.rows.dropped, result.rows.superseded) == (
        400,
        100,
        0,
    )


def test_parse_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bar_files, "TEXT_BYTES_PER_TASK", 1_000, raising=False)
    # Each synthetic file has a malformed line, which is written out by the task that parsed it.
    csv_template = (
        CSV_HEADER
        + "\n{0},Co,2024-01-01,1,1,1,1,1\n{0},Co,2024-01-02,1,1,1,1,1\nbroken"
    )
    tickers = [f"T{n:02d}" for n in range(90)]
    uploads = [
        make_upload(n, csv_template.format(ticker), f"{ticker}.csv")
        for n, ticker in enumerate(tickers)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        run_file_transform(
            make_bar_files_df(spark, *uploads),
            make_universe_df(spark),
            str(tmp_path),
            RUN_TS,
        )
    malformed_df = read_findings(spark, tmp_path, "malformed_lines")
    assert len(malformed_df.inputFiles()) >= 10 and malformed_df.count() == 90
    short_series_df = read_warnings(spark, str(tmp_path)).filter(
        "finding = 'thin_series'"
    )
    assert collect_sorted_rows(short_series_df, "subject", "n_rows") == [
        (ticker, 1) for ticker in tickers
    ]


def test_extract_outputs_share_partitioning_and_sort_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "TICKERS_PER_SHARD", 2, raising=False)
    tickers = [f"T{n:03d}" for n in range(120)]
    quotes = make_quotes_df(
        spark, [make_quote(ticker, n, 1.5) for n in (2, 0, 1, 0) for ticker in tickers]
    )
    run_extract(
        quotes,
        make_universe_df(spark, *reversed(tickers)),
        str(tmp_path),
        AS_OF,
        RUN_TS,
    )
    parts = read_keys_per_part_file(tmp_path, "combined")
    assert sum(parts, []) == [
        (ticker, str(day(n))) for ticker in tickers for n in range(3)
    ]
    assert max(map(len, parts)) <= 2 * 3
    for shard, part in enumerate(parts):
        assert (
            sum(read_keys_per_part_file(tmp_path, f"by_ticker/shard={shard}/*"), [])
            == part
        )
