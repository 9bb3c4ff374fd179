import csv
import re
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.errors import DataQualityError
from barlytics.functions.parsing import parse_number
from barlytics.sources.csv_files import (
    read_by_ticker,
    scan_csv,
    write_by_ticker,
    write_sorted_csv,
)
from barlytics.sources.files import VersionedOutput, published
from tests.support import (
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    collect_sorted_rows,
    settings,
)

# Synthetic company names, each covering a different CSV edge case.
EDGE_CASE_NAMES = [
    *(
        "a,b",
        'say "hi"',
        '"',
        " outer ",
        "\t",
        "Zoë 銀行",
        "back\\slash\\",
        '\\"',
        "#hash",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "",
        None,
        "NULL",
        "NaN",
        "x" * 10_000,
    ),
]


@pytest.fixture(scope="module")
def awkward(spark):
    values = {
        "volume": 2**63 - 1,
        "dividends": 1e-17 / 3,
        "extracted_at": datetime(2024, 3, 10, 2, 30, 0, 120),
    }
    rows = [
        make_bar("A", n, 0.0001, company_name=name, **values)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    tickers = ["#B", " C ", "D/E", "_F", "G%20", "H=1", "007", "", "I*"]
    return make_bars_df(spark, rows + [make_bar(ticker, 0, None) for ticker in tickers])


def test_combined_csv_round_trips_edge_case_values(spark, awkward, tmp_path):
    write_sorted_csv(awkward, str(tmp_path))
    assert collect_sorted_rows(
        scan_csv(spark, str(tmp_path), schemas.BARS)
    ) == collect_sorted_rows(awkward)


def test_per_ticker_csv_round_trips_edge_case_values(spark, awkward, tmp_path):
    write_by_ticker(awkward, str(tmp_path))
    assert collect_sorted_rows(
        read_by_ticker(spark, str(tmp_path))
    ) == collect_sorted_rows(awkward)


def test_rows_are_sorted_across_part_files(spark, tmp_path):
    rows = [
        row
        for n in range(40)
        for row in make_bars_from_closes(f"T{n * 7 % 40}", [1.0] * 5)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_sorted_csv(make_bars_df(spark, reversed(rows)), str(tmp_path))
    parts = sorted(Path(published(spark, str(tmp_path))).glob("*.csv"))
    written_rows = [
        line for part in parts for line in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(parts) > 1
    assert [(line["ticker"], line["date"]) for line in written_rows] == sorted(
        (row["ticker"], str(row["date"])) for row in rows
    )


def test_overwrites_only_written_tickers_when_file_names_collide(spark, tmp_path):
    output_dir = str(tmp_path)
    write_by_ticker(
        make_bars_df(
            spark,
            make_bars_from_closes("A.B", [1.0, 1.0])
            + make_bars_from_closes("A_B", [2.0]),
        ),
        output_dir,
    )
    for _ in range(2):
        write_by_ticker(make_bars_df(spark, [make_bar("A.B", 7, 3.0)]), output_dir)
    assert collect_sorted_rows(
        read_by_ticker(spark, output_dir), "ticker", "close"
    ) == [("A.B", 3.0), ("A_B", 2.0)]
    with pytest.raises(ValueError, match="amended"):
        scan_csv(spark, output_dir, schemas.BARS)
    write_by_ticker(read_by_ticker(spark, output_dir), output_dir, keep_others=False)
    assert collect_sorted_rows(scan_csv(spark, output_dir, schemas.BARS), "close") == [
        (2.0,),
        (3.0,),
    ]


def test_external_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "features.csv"
    text = "\N{BYTE ORDER MARK}Close,id,Above MA50,TICKER\r\nNaN,1,1.0,A\r\n2.5,2,maybe,B\r\n"
    path.write_bytes(text.encode())
    features = scan_csv(spark, str(path), schemas.FEATURES)
    assert features.dtypes == [
        ("ticker", "string"),
        ("close", "double"),
        ("above_ma50", "int"),
    ]
    assert collect_sorted_rows(features) == [("A", None, 1), ("B", 2.5, None)]


def test_large_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "bars.csv").write_text(
        "ticker,volume\n" + "".join(f",{n}\n" for n in range(999))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        bars = scan_csv(spark, str(tmp_path), schemas.BARS, multiline=False)
        assert bars.rdd.getNumPartitions() > 1
        assert collect_sorted_rows(bars) == [(None, n) for n in range(999)]


def test_unrelated_files_are_not_deleted_or_read(spark, awkward, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    for _ in range(2):
        write_sorted_csv(awkward, str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()
    assert scan_csv(spark, str(tmp_path), schemas.BARS).count() == awkward.count()
    assert len(VersionedOutput(spark, str(tmp_path)).superseded_folders()) == 1


@pytest.mark.parametrize("write", [write_sorted_csv, write_by_ticker])
def test_failed_overwrite_preserves_previous_output(spark, tmp_path, write):
    write(make_bars_df(spark, make_bars_from_closes("A", [1.0, 2.0])), str(tmp_path))
    failing_expr = F.when(F.assert_true(F.col("close") < 4).isNull(), F.col("close"))
    new_bars = make_bars_df(spark, make_bars_from_closes("A", [3.0, 4.0])).repartition(
        2
    )
    with pytest.raises(PySparkException):
        write(new_bars.withColumn("open", failing_expr), str(tmp_path))
    assert collect_sorted_rows(
        scan_csv(spark, str(tmp_path), schemas.BARS), "close"
    ) == [(1.0,), (2.0,)]


def test_each_ticker_shard_is_written_by_one_task(spark, tmp_path):
    write_by_ticker(
        make_bars_df(spark, [make_bar(f"T{n}", 0, 1.0) for n in range(40)]),
        str(tmp_path),
    )
    files = list(tmp_path.rglob("part-*.csv"))
    assert len(files) == 40
    assert all(
        file.parts[-3] == f"shard={int(file.name.split('-')[1])}" for file in files
    )


def test_mounted_output_matches_hadoop_output_without_crc_files(
    spark, awkward, tmp_path
):
    def read_csv_bytes(output_dir):
        return {
            file.parts[-3:-1]: file.read_bytes()
            for file in (tmp_path / output_dir).rglob("*.csv")
        }

    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bars.link./in", tmp_path.as_uri()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        write_by_ticker(awkward, str(tmp_path / "mounted"))
    write_by_ticker(awkward, "viewfs://bars/in/remote")
    assert len(read_csv_bytes("mounted")) == 10
    assert read_csv_bytes("mounted") == read_csv_bytes("remote")
    assert not list((tmp_path / "mounted").rglob("*.csv.crc"))
    for output_dir in ("viewfs://bars/in/mounted", str(tmp_path / "remote")):
        assert collect_sorted_rows(
            read_by_ticker(spark, output_dir)
        ) == collect_sorted_rows(awkward)


def test_ticker_files_are_listed_and_opened_lazily_on_executors(spark, tmp_path):
    write_by_ticker(
        make_bars_df(
            spark, make_bars_from_closes("A", [1.0]) + make_bars_from_closes("B", [2.0])
        ),
        str(tmp_path),
    )
    write_by_ticker(
        make_bars_df(spark, make_bars_from_closes("A", [3.0])), str(tmp_path)
    )
    stored_df = read_by_ticker(spark, str(tmp_path))
    assert collect_sorted_rows(stored_df, "ticker", "close") == [("A", 3.0), ("B", 2.0)]
    assert stored_df.inputFiles() == []
    # Corrupt the files. The error should surface only when a task opens them.
    for file in tmp_path.glob("edition-2-*/**/*.csv"):
        file.write_text("not,the,header\n1,2,3\n")
    corrupt_df = read_by_ticker(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="header"):
        corrupt_df.collect()


def test_parse_number_accepts_only_finite_decimals(spark):
    texts = [
        "".join(chars) for size in range(6) for chars in product("+-.0e d", repeat=size)
    ]
    texts += ["1e999", "-1E999", "1E308", "0x1p3", "NaN", "Infinity", "1\n", "٣"]
    text_df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, number in text_df.select("text", parse_number(F.col("text"))).collect():
        decimal_match = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        assert repr(number) == repr(
            float(text) if decimal_match and "999" not in text else None
        )


def test_strict_parsing_returns_null_for_malformed_values(spark, tmp_path, caplog):
    # Synthetic rows with values that Spark's lenient casts would accept.
    lines = [
        "date,close,volume,extracted_at,remark",
        "2024,inf,1d,2024-01,x",
        "2024-1-2,1d,,1:2,x",
    ]
    (tmp_path / "bars.csv").write_text("\n".join(lines))
    assert (
        collect_sorted_rows(scan_csv(spark, str(tmp_path), schemas.BARS))
        == [(None,) * 4] * 2
    )
    assert "remark" in caplog.text


def test_empty_file_has_no_columns(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    assert scan_csv(spark, str(tmp_path), schemas.BARS).columns == []


def test_missing_file_raises_data_quality_error(spark, tmp_path):
    with pytest.raises(DataQualityError, match="No CSV file"):
        scan_csv(spark, str(tmp_path / "absent.csv"), schemas.BARS)
