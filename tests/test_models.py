import random
from itertools import product

import numpy as np
import pytest

from barlytics import schemas
from barlytics.operators import models
from barlytics.operators.clustering import cluster_label, standardize
from barlytics.queries import analytics
from barlytics.queries.catalog import sql_for
from tests.odd_tables import generate_random_walk
from tests.support import (
    make_bar,
    make_bars_df,
    make_bars_from_closes,
    day,
    make_df,
    collect_sorted_rows,
    run_sql,
)

POINTS_SCHEMA = schemas.schema(number=schemas.COUNT, x=schemas.NUMBER, y=schemas.NUMBER)


def get_cluster_labels(spark, points, num_partitions=3):
    rows = [{"number": n, "x": x, "y": y} for n, (x, y) in enumerate(points)]
    df = make_df(spark, POINTS_SCHEMA, rows).repartition(num_partitions)
    labelled_df = df.select(
        "number", cluster_label(df, standardize(df, ["x", "y"]), k=4)
    )
    return np.array([label for _, label in collect_sorted_rows(labelled_df)])


def compute_inertia(points, labels):
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = [scaled[labels == label] for label in set(labels)]
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


@pytest.mark.parametrize("seed", range(3))
def test_cluster_inertia_is_close_to_brute_force_optimum(spark, seed):
    points = np.random.default_rng(seed).standard_t(2, size=(8, 2))
    min_inertia = min(
        compute_inertia(points, np.array([0, *other_labels]))
        for other_labels in product(range(4), repeat=7)
    )
    assert (
        compute_inertia(points, get_cluster_labels(spark, points)) <= 1.01 * min_inertia
    )


def test_separates_clusters_below_initial_grid_resolution(spark):
    centroids = np.repeat([[0, 0], [1e-5, 0], [50, 0], [0, 90]], 100, axis=0)
    points = centroids + np.random.default_rng(0).normal(0, 1e-8, centroids.shape)
    labels = get_cluster_labels(spark, points).reshape(4, 100)
    assert sorted(labels[:, 0]) == [0, 1, 2, 3] and (labels == labels[:, :1]).all()


def test_cluster_count_does_not_exceed_distinct_points(spark):
    assert len(set(get_cluster_labels(spark, [(0.1, 5.0), (0.7, 5.0)] * 20))) == 2


def test_clusters_do_not_depend_on_partitioning(spark):
    points = np.random.default_rng(0).normal(size=(500, 2))
    assert (
        get_cluster_labels(spark, points, 1) == get_cluster_labels(spark, points, 7)
    ).all()


def test_tickers_are_clustered_by_moments_of_valid_returns(spark, data_dir):
    expected = run_sql(data_dir, sql_for("return_moments")).to_pandas()
    actual = (
        analytics.risk_return_clusters(spark, data_dir).orderBy("ticker").toPandas()
    )
    assert list(actual.ticker) == list(expected.ticker)
    np.testing.assert_allclose(
        actual[["mean_return", "risk"]], expected[["mean_return", "risk"]]
    )
    assert list(actual.groupby("cluster").risk.mean().sort_values().index) == [
        0,
        1,
        2,
        3,
    ]


def split_examples(data_dir, query_name):
    examples = run_sql(data_dir, sql_for(query_name)).to_pandas()
    labelled = examples.dropna(subset="known_on")
    cutoff = analytics.MODEL_CUTOFF
    return labelled[labelled.known_on < cutoff], examples[examples.date >= cutoff]


def test_direction_holdout_log_loss_is_no_worse_than_reference_fit(spark, data_dir):
    training, holdout = split_examples(data_dir, "direction_examples")
    x, weights = np.stack(training.x), np.zeros(5)
    for _ in range(10):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (p * (1 - p)) @ x, x.T @ (training.went_up - p)
        )

    def log_loss(p_up):
        return -np.log(np.where(holdout.went_up, p_up, 1 - p_up)).mean()

    actual = (
        analytics.next_day_direction(spark, data_dir)
        .orderBy("ticker", "date")
        .toPandas()
    )
    columns = ["ticker", "date", "went_up"]
    assert actual[columns].values.tolist() == holdout[columns].values.tolist()
    reference_p_up = 1 / (1 + np.exp(-np.stack(holdout.x) @ weights))
    assert log_loss(actual.p_up) <= log_loss(reference_p_up) + 1e-4


@pytest.mark.parametrize("cutoff", [day(0), day(40)])
def test_direction_probability_is_valid_with_empty_or_single_class_training_set(
    spark, cutoff
):
    falling_bars = make_bars_df(
        spark, make_bars_from_closes("A", [200.0 - n for n in range(60)])
    )
    predictions = models.predict_next_day_direction(falling_bars, cutoff).collect()
    assert predictions and all(0 < row.p_up < 1 for row in predictions)


def test_volatility_forecast_matches_least_squares_fit(spark, data_dir):
    training, holdout = split_examples(data_dir, "volatility_examples")
    training = training[training.future > 0]
    weights = np.linalg.lstsq(
        np.stack(training.x), np.log(training.future), rcond=None
    )[0]
    actual = (
        analytics.volatility_forecast(spark, data_dir)
        .orderBy("ticker", "date")
        .toPandas()
    )
    np.testing.assert_array_equal(actual.future_volatility, holdout.future)
    np.testing.assert_allclose(
        actual.forecast, np.exp(np.stack(holdout.x) @ weights), rtol=1e-10
    )


def test_forecast_is_null_when_predictor_is_constant(spark):
    prices = [
        round(price) for price in generate_random_walk(random.Random(0), 120, step=0.05)
    ]
    rows = [
        make_bar("A", n, float(price), high=price * 1.5)
        for n, price in enumerate(prices)
    ]
    forecasts = models.forecast_volatility(make_bars_df(spark, rows), day(100))
    assert collect_sorted_rows(forecasts, "forecast") == [(None,)] * 20
