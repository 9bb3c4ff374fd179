"""Test the physical plan properties that the jobs rely on at scale."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from barlytics import schemas
from barlytics.functions import kernels
from barlytics.operators.indicators import enrich_bars
from barlytics.operators.lookups import filter_prices
from barlytics.operators.series import drop_superseded
from barlytics.queries import analytics, checks, features, reporting
from barlytics.sources.bar_files import parse_lines
from barlytics.sources.csv_files import scan_csv
from barlytics.sources.inputs import InputTables
from tests.support import day, get_executed_plan, settings


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_indicators_use_one_shuffle_one_sort_and_no_python_udfs(spark, data_dir):
    plan = get_executed_plan(features.enrich_bars(spark, data_dir))
    assert (count_shuffles(plan), plan.count("Sort ["), plan.count("Window [")) == (
        1,
        1,
        4,
    )
    assert "Python" not in plan


def test_sorting_range_partitioned_features_adds_no_shuffle(spark, data_dir):
    series = drop_superseded(
        InputTables(spark, data_dir).bars().repartitionByRange("ticker")
    )
    assert (
        count_shuffles(get_executed_plan(enrich_bars(series).orderBy("ticker", "date")))
        == 1
    )


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(reporting.signal_distribution(spark, data_dir))
    assert (
        "struct<ticker:string,date:date,close:double,extracted_at:timestamp_ntz>"
        in plan
    )
    assert "_square" not in plan


def test_non_broadcast_universe_join_does_not_reshuffle_bars(spark, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(reporting.country_returns(spark, data_dir))
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning(ticker") == plan.count("FileScan") == 2


def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, tmp_path, capsys):
    inputs = InputTables(spark, data_dir)
    (tmp_path / "features.csv").write_text(",".join(schemas.FEATURES.names))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        scan_csv(spark, str(tmp_path), schemas.FEATURES).explain("codegen")
        parse_lines(inputs.bar_files()).explain("codegen")
        enrich_bars(drop_superseded(inputs.bars())).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_bar_files_are_scanned_once(spark, data_dir):
    assert (
        get_executed_plan(parse_lines(InputTables(spark, data_dir).bar_files())).count(
            "FileScan"
        )
        == 1
    )


def test_kernels_unpickle_without_importing_barlytics(tmp_path):
    payload = cloudpickle.dumps(
        [kernels.smooth_columns, kernels.clip_outliers, kernels.similar_rows]
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); exit('barlytics' in sys.modules)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_lookup_filters_are_pushed_down(spark, data_dir):
    filtered_df = filter_prices(
        InputTables(spark, data_dir).bars(), tickers=["A"], start=day(0)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 500}):
        plan = get_executed_plan(filtered_df)
    assert "EqualTo(ticker,A)" in plan and "GreaterThanOrEqual(date,2024-01-01)" in plan


def test_top_n_per_market_applies_partial_limit_before_shuffle(spark, data_dir):
    plan = get_executed_plan(analytics.month_end_rankings(spark, data_dir))
    assert re.search(r"WindowGroupLimit \[country.*Partial", plan)


@pytest.mark.parametrize("query", [reporting.best_performers, checks.load_outages])
def test_global_ordering_avoids_single_partition(spark, data_dir, query):
    assert "SinglePartition" not in get_executed_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query", [analytics.cross_market_correlation, checks.approx_feed_coverage]
)
def test_shared_aggregate_reuses_exchange(spark, data_dir, query):
    result = query(spark, data_dir)
    result.collect()
    assert "ReusedExchange" in get_executed_plan(result)
