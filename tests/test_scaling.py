import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators.scaling import (
    broadcast_if_small,
    hot_key_filter,
    add_global_rank,
    add_exclusive_prefix_sum,
)
from barlytics.operators.series import build_daily_series, get_latest_per_ticker
from tests.support import (
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    make_df,
    hours_after_fetch,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_daily_series_keeps_latest_version_of_each_bar(spark):
    correction = make_bar("A", 0, None, extracted_at=hours_after_fetch(1))
    null_key_rows = [make_bar(None, 0, 3.0), make_bar("A", 0, 4.0, date=None)]
    rows = [
        correction,
        correction,
        *make_bars_from_closes("A", [1.0, 2.0]),
        *null_key_rows,
    ]
    series = build_daily_series(make_bars_df(spark, rows))
    assert collect_sorted_rows(series, "ticker", "close") == [("A", None), ("A", 2.0)]


def test_latest_bar_is_selected_per_ticker(spark):
    bars = make_bars_df(
        spark,
        make_bars_from_closes("LIVE", [1.0, 2.0, 3.0])
        + make_bars_from_closes("STALE", [9.0]),
    )
    assert collect_sorted_rows(get_latest_per_ticker(bars), "ticker", "close") == [
        ("LIVE", 3.0),
        ("STALE", 9.0),
    ]


def test_hot_key_is_deduplicated_before_partitioning_by_ticker(spark):
    uniform_rows = [
        row
        for n in range(300)
        for row in make_bars_from_closes(f"T{n}", [1.0, 2.0, 3.0])
    ]
    hot_key_rows = [
        make_bar("HOT", n % 3, float(n), extracted_at=hours_after_fetch(n))
        for n in range(15_000)
    ]
    assert hot_key_filter(make_bars_df(spark, uniform_rows), "ticker") is None

    series = build_daily_series(make_bars_df(spark, uniform_rows + hot_key_rows))
    assert "WindowGroupLimit" in get_executed_plan(series)
    assert series.count() == len(uniform_rows) + 3
    hot_key_df = series.filter("ticker = 'HOT'")
    assert collect_sorted_rows(hot_key_df, "close") == [
        (14_997.0,),
        (14_998.0,),
        (14_999.0,),
    ]


@pytest.mark.parametrize("limit_bytes, broadcast", [(1_000_000, True), (5_000, False)])
def test_broadcasts_only_within_size_limit(spark, limit_bytes, broadcast):
    lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = spark.range(100).join(
            broadcast_if_small(lookup_df, limit_bytes), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
        assert joined_df.count() == 10


def test_prefix_sum_accumulates_across_range_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        totals = add_exclusive_prefix_sum(
            spark.range(200), "before", F.col("id"), F.desc("id")
        )
        assert collect_sorted_rows(totals) == [
            (n, sum(range(n + 1, 200))) for n in range(200)
        ]


@pytest.mark.parametrize("descending", [True, False])
def test_global_rank_matches_window_rank(spark, descending):
    rng = random.Random(0)
    values = [
        rng.choice([None, 0.0, -0.0, round(rng.gauss(0, 9), 1), 1e300])
        for _ in range(500)
    ]
    schema = schemas.schema(ticker=schemas.TEXT, x=schemas.NUMBER)
    df = make_df(
        spark, schema, [{"ticker": f"T{n}", "x": x} for n, x in enumerate(values)]
    )
    rank = F.rank().over(Window.orderBy(F.desc("x") if descending else F.asc("x")))
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = add_global_rank(df, "x", descending)
        assert "SinglePartition" not in get_executed_plan(ranked_df)
        assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
            df.select(rank, "*")
        )
