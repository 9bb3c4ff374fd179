import json

import pytest

from barlytics import schemas
from barlytics.cli import main
from barlytics.sources.versioned import VersionedTable
from barlytics.sources.warehouse import Warehouse
from tests.support import CSV_HEADER, day, collect_sorted_rows

RUN_TIME_ARG = "--run-time 2024-10-01T06:00"


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    def run_command(command, exit_code=0):
        argv = [
            arg.format(data=data_root / "sf0.001", out=tmp_path)
            for arg in command.split()
        ]
        assert main(argv) == exit_code
        return capsys.readouterr().out

    return run_command


def test_stepwise_etl_via_csv_matches_refresh(spark, run, tmp_path):
    run("extract --data {data} --output {out}/raw " + RUN_TIME_ARG)
    run(
        "transform --data {data} --bars {out}/raw/combined --output {out} "
        + RUN_TIME_ARG
    )
    run(
        "load --data {data} --features {out}/features --warehouse {out}/stepwise "
        + RUN_TIME_ARG
    )
    run("refresh --data {data} --warehouse {out}/whole " + RUN_TIME_ARG)

    stepwise = Warehouse(spark, str(tmp_path / "stepwise")).published()
    refreshed = Warehouse(spark, str(tmp_path / "whole")).published()
    assert collect_sorted_rows(stepwise.prices) == collect_sorted_rows(refreshed.prices)
    assert collect_sorted_rows(stepwise.metadata) == collect_sorted_rows(
        refreshed.metadata
    )
    status = json.loads(run("status --warehouse {out}/whole"))
    assert (status["status"], status["rows_loaded"]) == (
        "SUCCESS",
        refreshed.prices.count(),
    )
    assert "Insufficient Data" in run("describe --warehouse {out}/whole")
    assert "2024-10-01" in run("run-report refresh --warehouse {out}/whole")
    assert "extracted_at" in run(
        "run-report load --run-id 1 --warehouse {out}/stepwise"
    )
    assert "SUCCESS" not in run("run-report refresh --warehouse {out}/stepwise")


def test_readjust_writes_archive_and_vendor_rows(spark, run, tmp_path):
    assert "price_factor" in run("readjust --data {data} --output {out}")
    stored = VersionedTable(spark, str(tmp_path), schemas.READJUSTED_HISTORY).read()
    assert set(collect_sorted_rows(stored, "source")) == {("archive",), ("vendor",)}


def test_transforms_loads_and_reports_on_uploaded_files(run, tmp_path):
    (tmp_path / "uploads").mkdir()
    lines = [f"ACME,Acme,{day(n)},1,2,1,{10 + n},5" for n in range(3)]
    (tmp_path / "uploads" / "ACME_raw.csv").write_text("\n".join([CSV_HEADER, *lines]))
    assert "ACME" in run(
        "transform --data {data} --uploads {out}/uploads --output {out}"
    )
    run("load --data {data} --features {out}/features --warehouse {out}/tables")
    assert "top_moves" in run("reports --warehouse {out}/tables --output {out}/reports")
    assert "overview" in run(
        "dashboard --warehouse {out}/tables --output {out}/dashboard"
    )


def test_fatal_finding_returns_exit_code_one(run):
    assert "No run" in run("status --warehouse {out}")
    run("load --data {data} --features {out}/absent --warehouse {out}", exit_code=1)
    assert json.loads(run("status --warehouse {out}"))["status"] == "FAILED"


def test_stream_backfills_from_archive(run):
    command = "stream signals --data {data} --landing {out}/landing --state {out}/state"
    backfill_output = run(command + " --backfill 2 --compact")
    assert backfill_output == run(command) != run(command.replace("{out}", "{out}/new"))


def test_queries_can_be_listed_and_run_by_name(run):
    assert "portfolio_snapshot" in run("list")
    assert "stock_splits" in run("query null_profile --data {data}")
