"""Small input tables covering every kind of data quality issue the inputs allow.

All data is synthetic, including the deliberately corrupted CSV text.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    CSV_HEADER,
    TABLE_SCHEMAS,
    make_arrow_table,
    make_audit_row,
    make_bar,
    make_bars_from_closes,
    day,
    make_listing,
    make_quote,
    make_upload,
)

NAN = float("nan")
COMPANY_NAMES = [
    'Quote "Q", Inc.',
    " padded ",
    "Zoë 銀行",
    "two\nlines",
    "back\\slash",
    "#hash",
    "",
]

# Includes two tickers that map to the same file name, and two that sort differently
# by UTF-16 code unit than by code point.
TICKERS = [
    "A.B",
    "A_B",
    "a.b",
    "M&N-1",
    "ZORVAQ",
    "\U0001d400X",
    "\uff21X",
    "TWIN1",
    "TWIN2",
]


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all five input tables as Parquet. Omitted tables are written empty."""
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def write_odd_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        folder,
        ticker_universe=_generate_universe(rng),
        daily_bars=_generate_bars(rng),
        vendor_quotes=_generate_quotes(rng),
        bar_files=_generate_bar_files(rng),
        etl_audit_log=_generate_audit_log(rng),
    )


def generate_random_walk(
    rng: random.Random, days: int, step: float = 0.02
) -> list[float]:
    prices = [rng.uniform(20, 200)]
    while len(prices) < days:
        prices.append(prices[-1] * (1 + rng.gauss(0, step)))
    return [round(price, 4) for price in prices]


def _generate_universe(rng: random.Random) -> list[dict]:
    default_listings = [make_listing(ticker) for ticker in TICKERS[-2:]]
    return default_listings + [
        make_listing(
            ticker,
            company_name=COMPANY_NAMES[index % len(COMPANY_NAMES)],
            exchange=rng.choice(["NORTHX", "SOUTHX", None]),
            country=rng.choice(["Valdoria", "Valdoria", "São Sul", "All", None]),
            sector=rng.choice(["Lending", "lending", "Lending ", None]),
        )
        for index, ticker in enumerate(
            [*TICKERS[:2], *TICKERS[3:-2], "FLAT", "DOWN", "NODATA"]
        )
    ]


def _generate_bars(rng: random.Random) -> list[dict]:
    rows = []
    shared_closes = generate_random_walk(rng, 240)
    for ticker in TICKERS:
        for day_offset, close in enumerate(
            shared_closes if "TWIN" in ticker else generate_random_walk(rng, 240)
        ):
            if rng.random() < 0.03:
                continue
            high = round(close * rng.uniform(1, 1.03), 4)
            low = round(close * 0.99, 4)
            if rng.random() < 0.02:
                close = rng.choice([None, 0.0, -close, round(close * 100, 4)])
            values = {
                "high": high if rng.random() > 0.02 else None,
                "low": low,
                "volume": rng.choice([0, 100, 200, rng.randrange(10**10)]),
                "dividends": rng.choice([None, 0.0, 0.123456789]),
                "company_name": rng.choice(COMPANY_NAMES),
                "extracted_at": datetime(
                    2024, 9, rng.choice([1] * 30 + [9]), 6, 0, 0, day_offset % 2
                ),
            }
            rows.append(make_bar(ticker, day_offset, close, **values))
    rows += (
        make_bars_from_closes("FLAT", [50.0] * 70)
        + make_bars_from_closes("ONE", [5.0])
        + make_bars_from_closes("TWO", [5.0, 6.0])
    )
    rows += make_bars_from_closes("UP", [100.0 + n for n in range(60)])
    rows += make_bars_from_closes("DOWN", [200.0 - n for n in range(50)])
    rows += make_bars_from_closes(
        "NULLBASE", [None, *generate_random_walk(rng, 30), None]
    )
    rows += make_bars_from_closes(
        "ZEROBASE", [0.0, *generate_random_walk(rng, 30), 0.0, 7.0]
    )
    rows += make_bars_from_closes("ZEROMEAN", [1.0, 2.0, -2.0])
    corrections = [
        {
            **row,
            "close": rng.choice([None, 77.7]),
            "extracted_at": datetime(2024, 9, 20),
        }
        for row in rng.sample(rows, 25)
    ]
    # Duplicate one bar enough times to trigger hot-key handling for its ticker.
    rows += corrections + rng.sample(rows, 60) + [rows[5]] * 12_000
    rng.shuffle(rows)
    return rows


def _generate_quotes(rng: random.Random) -> list[dict]:
    # The first timestamp falls in a DST gap in the test session's time zone.
    fetch_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 10, 1, 6),
        datetime(2024, 10, 1, 6, 0, 1),
    ]
    fetch_times += [
        datetime(2024, 9, 24, 5) + timedelta(minutes=17 * n) for n in range(9)
    ]
    fetch_times += [datetime(2024, 9, 27, 1), datetime(2024, 9, 30, 1)]
    rows = []
    for ticker in TICKERS:
        history = generate_random_walk(rng, 300)
        for fetched_at in (
            fetch_times if ticker == "ZORVAQ" else rng.sample(fetch_times, 3)
        ):
            factor = rng.choice([1, 1, 0.987654321])
            for day_offset in [*range(-93, -88), *range(rng.choice([200, 260]), 276)]:
                close = history[day_offset] * factor
                values = {
                    "volume": rng.choice([None, NAN, 0.0, 1234.9, 1e9]),
                    "dividends": rng.choice([None, NAN, 0.0, 0.123456789]),
                    "extracted_at": fetched_at,
                }
                if rng.random() < 0.03:
                    close = rng.choice([None, NAN, 0.0, -close, 0.00004])
                rows.append(make_quote(ticker, day_offset, close, **values))
            for date_str in (
                "",
                "NaT",
                "2024-02-30",
                "2024-3-5 00:00:00",
                "0000-00-00",
                "2024",
            ):
                rows.append(
                    make_quote(ticker, 0, 1.0, date=date_str, extracted_at=fetched_at)
                )
    # Two date strings for the same day. This duplicate fails only the 26 September refresh.
    duplicates = [
        make_quote("FLAT", 260, 5.0),
        make_quote("FLAT", 260, 6.0, date=f"{day(260)} 14:00:00+05:30"),
    ]
    rows += [{**row, "extracted_at": datetime(2024, 9, 25, 12)} for row in duplicates]
    rows.append(
        make_quote("FLAT", 0, 1.0, date="NaT", extracted_at=datetime(2024, 9, 26, 12))
    )
    # Quotes fetched before, at the same time as, and after the archived bar for the same day.
    rows += [
        make_quote("UP", n, 1.0, extracted_at=datetime(2024, 9, 1, 4 + n))
        for n in range(3)
    ]
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _generate_bar_files(rng: random.Random) -> list[dict]:
    def make_lines(ticker: str, start_offset: int) -> list[str]:
        lines = []
        for day_offset, close in enumerate(
            generate_random_walk(rng, 70), start=start_offset
        ):
            fields = [
                ticker,
                '"Say ""hi"", Ltd "',
                str(day(day_offset)),
                *[str(close)] * 4,
                "1200.0",
            ]
            if rng.random() < 0.1:
                corrupt_values = [
                    "",
                    "NaN",
                    "inf",
                    "n/a",
                    '"1,204.5"',
                    "1e2",
                    " 5",
                    "1e999",
                    "-3",
                    '"open',
                ]
                fields[rng.randrange(len(fields))] = rng.choice(corrupt_values)
            lines.append(",".join(fields[: rng.choice([8] * 40 + [4])]))
        return [*lines, "", lines[3], lines[4] + ",extra"]

    uppercase_header = CSV_HEADER.upper()
    files = [
        ("A_B_raw.csv", "\n".join([CSV_HEADER, *make_lines("A.B", 0)])),
        (
            "A_B_raw.csv",
            "\r\n".join(
                ["\N{BYTE ORDER MARK}" + uppercase_header, *make_lines("A.B", 10), ""]
            ),
        ),
        (
            "all.csv",
            "\n".join(
                [
                    CSV_HEADER.replace("_", " "),
                    *make_lines("A.B", 60),
                    *make_lines("TWIN1", 0),
                ]
            ),
        ),
        ("M_raw.csv", "\n".join([CSV_HEADER, *make_lines("M&N-1", 0)])),
        (
            "M_raw.csv",
            "\n".join([CSV_HEADER.replace("close", "last"), *make_lines("M&N-1", 0)]),
        ),
        ("header.csv", CSV_HEADER + "\r\n"),
        ("empty.csv", ""),
        ("null.csv", None),
    ]
    return [
        make_upload(n, content, name, hour=n // 2)
        for n, (name, content) in enumerate(files)
    ]


def _generate_audit_log(rng: random.Random) -> list[dict]:
    ticker_lists = [
        None,
        "[]",
        "",
        "not json",
        '["A.B", "A.B", "TWIN1"]',
        '["\\uff21X","NODATA"]',
    ]
    return [
        make_audit_row(
            run_id,
            rng.choice(["SUCCESS", "SUCCESS", "FAILED", "success"]),
            rng.choice(ticker_lists),
            notes=rng.choice([None, "disk full\nat step 2"]),
        )
        for run_id in rng.sample(range(1, 500), 80)
    ]
