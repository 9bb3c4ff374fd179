"""Tests for parsing landed CSV files. All file content, including corruption, is synthetic."""

import itertools
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.parsing import parse_as, split_fields
from barlytics.sources import bar_files
from barlytics.sources.bar_files import parse_lines
from tests.support import (
    CSV_HEADER,
    make_bar_files_df,
    make_df,
    collect_sorted_rows,
    make_upload,
)

LINE = "A,Acme,2024-01-02,1,2,0.5,1.5,100"


def evaluate(spark, expression, texts):
    df = make_df(
        spark, schemas.schema(text=schemas.TEXT), [{"text": text} for text in texts]
    )
    return dict(df.select("text", expression).collect())


def reference_split_line(line):
    """Split a CSV line into fields in pure Python. Return None if a quote is unclosed."""
    raw_field = line.partition(",")[0]
    if line.startswith('"'):
        end = find_closing_quote(line)
        if end and line[end : end + 1] in ("", ","):
            return prepend_field(line[1 : end - 1].replace('""', '"'), line[end:])
        if not find_closing_quote(raw_field):
            return None
    return prepend_field(raw_field, line[len(raw_field) :])


def find_closing_quote(text):
    pos = 1
    while pos < len(text):
        if text[pos] == '"' and text[pos : pos + 2] != '""':
            return pos + 1
        pos += 2 if text[pos] == '"' else 1
    return None


def prepend_field(field, remainder):
    remaining_fields = reference_split_line(remainder[1:]) if remainder else []
    return None if remaining_fields is None else [field, *remaining_fields]


def test_split_fields_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    assert evaluate(spark, split_fields(F.col("text")), lines) == {
        line: reference_split_line(line) for line in lines
    }


def test_later_quoted_field_does_not_terminate_unclosed_quote(spark):
    expected = {
        '"open,"Acme, Inc.",1': None,
        '"Zen" Bank,5" tall': ['"Zen" Bank', '5" tall'],
    }
    assert evaluate(spark, split_fields(F.col("text")), expected) == expected


def test_long_lines_are_not_truncated(spark):
    line = '"' + 'ab"",' * 100_000 + '"' + ",x" * 50_000
    [fields] = evaluate(spark, split_fields(F.col("text")), [line]).values()
    assert fields == ['ab",' * 100_000, *["x"] * 50_000]


@pytest.mark.parametrize(
    "kind, valid, invalid",
    [
        (
            schemas.NUMBER,
            {"1": 1.0, "-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01},
            "NaN|inf|Infinity|n/a|1,204.5| 1|1 |1d|0x1p1|1e999|-|.".split("|"),
        ),
        (
            schemas.COUNT,
            {
                "12.0": 12,
                "-12.9": -12,
                "1e3": 1000,
                "9007199254740993": 9007199254740993,
            },
            ["1e30", "99999999999999999999", "NaN"],
        ),
        (
            schemas.DATE,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-2-1",
                "2024",
                "01/02/2024",
                "2024-02-01 00:00:00",
                "2024-02-01\r",
            ],
        ),
        (
            schemas.TIMESTAMP,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 02:30:60",
            ],
        ),
        (schemas.TEXT, {" a ": " a ", "NaN": "NaN"}, []),
    ],
)
def test_values_are_parsed_strictly(spark, kind, valid, invalid):
    expected = {**valid, **dict.fromkeys([*invalid, "", None])}
    assert evaluate(spark, parse_as(F.col("text"), kind), expected) == expected


def test_each_file_is_parsed_with_its_own_header(spark):
    files = make_bar_files_df(
        spark,
        make_upload(1, f"{CSV_HEADER}\n\n{LINE}\n{LINE}"),
        make_upload(
            2,
            '\N{BYTE ORDER MARK}"CLOSE",Company Name,Extra,close\r\n7," B, Inc. ",x,8\r\n',
        ),
    )
    bars = bar_files.select_bars(parse_lines(files))
    assert collect_sorted_rows(
        bars, "file_id", "line_no", "ticker", "company_name", "close"
    ) == [
        (1, 3, "A", "Acme", 1.5),
        (1, 4, "A", "Acme", 1.5),
        (2, 2, None, " B, Inc. ", 7.0),
    ]
    assert collect_sorted_rows(
        bar_files.select_accepted_bars(parse_lines(files)), "file_id"
    ) == [(1,), (1,)]


def test_malformed_lines_are_rejected_with_line_number_and_reason(spark):
    malformed_line = LINE.replace("Acme", '"Ac\nme"')
    files = make_bar_files_df(
        spark, make_upload(1, f"{CSV_HEADER}\n{LINE},9\n{malformed_line}\n{LINE}")
    )
    assert collect_sorted_rows(
        bar_files.malformed_lines(parse_lines(files)), "line_no", "reason"
    ) == [
        (2, "wrong field count"),
        (3, "unclosed quote"),
        (4, "wrong field count"),
    ]
    assert collect_sorted_rows(
        bar_files.select_bars(parse_lines(files)), "line_no"
    ) == [(5,)]


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(spark):
    lines = [f"A,Acme,2024-01-02,1,2,0.5,1.5,{line_no}" for line_no in range(2, 40_002)]
    files = make_bar_files_df(spark, make_upload(1, "\r\n".join([CSV_HEADER, *lines])))
    bars = bar_files.select_bars(parse_lines(files))
    assert collect_sorted_rows(bars, "line_no", "volume") == [
        (n, n) for n in range(2, 40_002)
    ]
    assert bars.select(F.spark_partition_id()).distinct().count() > 4


def test_validation_returns_one_result_per_file(spark):
    files = make_bar_files_df(
        spark,
        make_upload(1, f"{CSV_HEADER}\n{LINE.replace('1.5', '-0.0')}\ncut"),
        make_upload(2, f"{CSV_HEADER}\r\n"),
        make_upload(3, f"{CSV_HEADER.replace('high,low', 'low ,top')}\n{LINE}"),
        make_upload(4, None),
    )
    columns = (
        "missing_columns",
        "data_rows",
        "bad_lines",
        "nonpositive_closes",
        "accepted",
    )
    assert collect_sorted_rows(
        bar_files.validate_files(parse_lines(files)), "file_id", *columns
    ) == [
        (1, "", 1, 1, 1, True),
        (2, "", 0, 0, 0, False),
        (3, "high,low", 1, 0, 0, False),
        (4, CSV_HEADER, 0, 0, 0, False),
    ]


def test_latest_file_is_selected_by_landed_at_then_file_id(spark):
    files = make_bar_files_df(
        spark,
        make_upload(9, "", hour=0),
        make_upload(1, "", hour=1),
        make_upload(2, "", hour=1),
    )
    assert collect_sorted_rows(bar_files.get_latest_file_ids(files), "file_id") == [
        (2,)
    ]


def test_reads_csv_files_from_directory(spark, tmp_path):
    (tmp_path / "A_raw.csv").write_bytes(f"{CSV_HEADER}\r\n{LINE}\r\n".encode())
    os.utime(tmp_path / "A_raw.csv", (0, 1_704_067_200))
    (tmp_path / "notes.txt").write_text("no bars here")
    bars = bar_files.select_bars(
        parse_lines(bar_files.list_csv_files(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(bars, "file_name", "ticker", "volume") == [
        ("A_raw.csv", "A", 100)
    ]
    assert collect_sorted_rows(bars, "landed_at") == [(datetime(2024, 1, 1),)]
