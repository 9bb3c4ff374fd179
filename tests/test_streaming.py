"""Streaming jobs match the batch result regardless of input order, batching and retries."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barlytics import schemas
from barlytics.queries.catalog import sql_for
from barlytics.sources.files import CommitLog
from barlytics.sources.inputs import InputTables
from barlytics.streaming.quotes import (
    FeedHealthJob,
    LatestSignalsJob,
    UpsertBarsJob,
    LatestExtractsJob,
)
from barlytics.streaming.uploads import LatestValidFilesJob
from tests.odd_tables import write_odd_tables
from tests.support import (
    CSV_HEADER,
    make_arrow_table,
    hours_after_fetch,
    in_order,
    make_quote,
    collect_sorted_rows,
    run_sql,
    count_stored_rows,
    arrow_to_tuples,
    make_universe_df,
    make_upload,
)

JOBS = {
    "ingest_stream": LatestExtractsJob,
    "stream_upsert_bars": UpsertBarsJob,
    "stream_latest_signals": LatestSignalsJob,
    "stream_feed_health": FeedHealthJob,
    "stream_bar_files": LatestValidFilesJob,
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_odd_tables(tmp_path_factory.mktemp("odd"))


def create_job(job_class, spark, folder, universe_df):
    extra_args = (
        [universe_df] if job_class in (LatestExtractsJob, FeedHealthJob) else []
    )
    return job_class(spark, str(folder / "landing"), str(folder / "state"), *extra_args)


def write_landing_file(folder, arrow_table):
    landing_dir = folder / "landing"
    landing_dir.mkdir(exist_ok=True)
    path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table, path)
    return path


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_result_with_out_of_order_input_and_mid_batch_crash(
    spark, tables, tmp_path, monkeypatch, name
):
    is_file_job = JOBS[name] is LatestValidFilesJob
    source, timestamp_col = (
        ("bar_files", "landed_at") if is_file_job else ("vendor_quotes", "extracted_at")
    )
    rows = pq.read_table(f"{tables}/{source}.parquet").sort_by(
        [(timestamp_col, "descending")]
    )
    batch_size = len(rows) // 3 + 1
    original_add = CommitLog.add

    def commit_and_crash(*args, **kwargs):
        original_add(*args, **kwargs)
        raise OSError("the job died after a write, before saving its progress")

    def restart_job():
        return create_job(
            JOBS[name], spark, tmp_path, InputTables(spark, tables).universe()
        )

    write_landing_file(tmp_path, rows[:batch_size])
    restart_job().catch_up()
    write_landing_file(tmp_path, rows[batch_size : 2 * batch_size])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "add", commit_and_crash)
        restart_job().catch_up()
    write_landing_file(tmp_path, rows[2 * batch_size :])
    restart_job().catch_up()
    assert collect_sorted_rows(restart_job().read()) == in_order(
        arrow_to_tuples(run_sql(tables, sql_for(name)))
    )


@pytest.mark.parametrize("kind", [LatestExtractsJob, LatestSignalsJob])
def test_extract_without_valid_dates_supersedes_late_arriving_older_extract(
    spark, tmp_path, kind
):
    job = create_job(kind, spark, tmp_path, make_universe_df(spark, "A"))
    for row in (
        make_quote("A", 0, 1.0, date="NaT", extracted_at=hours_after_fetch(1)),
        make_quote("A", 0, 1.0),
    ):
        write_landing_file(tmp_path, make_arrow_table(schemas.QUOTES, [row]))
        job.catch_up()
    assert job.read().count() == 0


def test_file_is_ingested_exactly_once_regardless_of_modification_time(spark, tmp_path):
    job = create_job(FeedHealthJob, spark, tmp_path, make_universe_df(spark))
    quotes = make_arrow_table(schemas.QUOTES, [make_quote("A", 0, 1.0)])
    job.catch_up()
    write_landing_file(tmp_path, quotes)
    job.catch_up()
    os.utime(write_landing_file(tmp_path, quotes), (1, 1))
    query = job.follow("1 second", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    job.catch_up()
    assert collect_sorted_rows(job.read(), "n_rows", "n_extracts") == [(2, 1)]


def make_landing_rows(job_class, num_tickers, hour):
    """Build one synthetic bar per ticker, as quotes or file uploads depending on the job."""
    if job_class is LatestValidFilesJob:
        csv_texts = [
            f"{CSV_HEADER}\nT{n},Acme,2024-01-02,1,1,1,{hour},5"
            for n in range(num_tickers)
        ]
        uploads = [
            make_upload(9000 * hour + n, text, f"T{n}.csv", hour)
            for n, text in enumerate(csv_texts)
        ]
        return make_arrow_table(schemas.BAR_FILES, uploads)
    quotes = [
        make_quote(f"T{n}", 0, hour, extracted_at=hours_after_fetch(hour))
        for n in range(num_tickers)
    ]
    return make_arrow_table(schemas.QUOTES, quotes)


@pytest.mark.parametrize("tickers", [100, 1000])
@pytest.mark.parametrize(
    "kind", [LatestExtractsJob, UpsertBarsJob, LatestSignalsJob, LatestValidFilesJob]
)
def test_rows_written_per_batch_are_independent_of_table_size(
    spark, tmp_path, kind, tickers
):
    job = create_job(
        kind,
        spark,
        tmp_path,
        make_universe_df(spark, *[f"T{n}" for n in range(tickers)]),
    )
    write_landing_file(tmp_path, make_landing_rows(kind, tickers, hour=1))
    job.catch_up()
    initial_count = count_stored_rows(tmp_path / "state")
    write_landing_file(tmp_path, make_landing_rows(kind, 30, hour=2))
    job.catch_up()
    # Each file is stored as two rows: its validation result and its bar.
    assert count_stored_rows(tmp_path / "state") - initial_count == (
        60 if kind is LatestValidFilesJob else 30
    )
    result = collect_sorted_rows(job.read())
    job.compact()
    assert collect_sorted_rows(job.read()) == result and len(result) == tickers


def test_invalid_upload_is_recorded_without_overwriting_valid_data(spark, tmp_path):
    job = create_job(LatestValidFilesJob, spark, tmp_path, None)
    # Two valid synthetic files, followed by one truncated after its header.
    csv_texts = [
        f"{CSV_HEADER}\nA,Acme,2024-01-02,1,1,1,{close},5" for close in (1, 2)
    ] + [CSV_HEADER]
    for file_id, text in enumerate(csv_texts):
        write_landing_file(
            tmp_path,
            make_arrow_table(
                schemas.BAR_FILES, [make_upload(file_id, text, hour=file_id)]
            ),
        )
    job.catch_up(files_per_batch=1)
    assert collect_sorted_rows(job.bars.read(), "file_id", "close") == [(1, 2.0)]
    assert collect_sorted_rows(job.rejected(), "file_id", "reason") == [
        (2, "no data rows")
    ]
