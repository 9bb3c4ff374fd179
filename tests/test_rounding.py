import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.rounding import (
    exact_sum,
    mean_half_up,
    mean_half_even,
    round_away,
    round_even,
)
from tests.support import make_df

VALUES_SCHEMA = schemas.schema(group=schemas.COUNT, x=schemas.NUMBER)


def evaluate(spark, expression, values):
    df = make_df(spark, VALUES_SCHEMA, [{"x": value} for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_round_even_matches_numpy(spark):
    values = [
        0.125,
        1.015,
        0.545,
        *np.round(np.random.default_rng(0).normal(0, 50, 2000), 3),
    ]
    rounded = evaluate(spark, round_even(F.col("x"), 2), values)
    assert rounded[:3] == [0.12, 1.01, 0.55]
    assert rounded == np.round(values, 2).tolist()


def test_round_away_uses_decimal_representation(spark):
    rounded = evaluate(
        spark, round_away(F.col("x"), 2), [0.125, 1.015, -1.005, 1.0049, None]
    )
    assert rounded == [0.13, 1.02, -1.01, 1.0, None]


@pytest.mark.parametrize("rounding", [round_even, round_away])
def test_rounding_normalizes_negative_zero(spark, rounding):
    [zero] = evaluate(spark, rounding(F.col("x"), 2), [-0.001])
    assert math.copysign(1, zero) == 1


def test_means_round_ties_correctly_and_sums_are_exact(spark):
    rng = random.Random(0)
    groups = [
        rng.sample(range(-(10**7), 10**7), rng.choice([2, 4, 6])) for _ in range(400)
    ]
    rows = [
        {"group": n, "x": units / 1e4}
        for n, group in enumerate(groups)
        for units in group
    ]
    aggregates = (
        make_df(spark, VALUES_SCHEMA, [*rows, {"group": 0, "x": None}])
        .repartition(5)
        .groupBy("group")
        .agg(mean_half_even("x", 4), mean_half_up("x", 4), exact_sum("x"))
    )
    for group_id, half_even, half_up, total in aggregates.collect():
        mean = Fraction(sum(groups[group_id]), len(groups[group_id]))
        assert half_even == round(mean) / 1e4
        assert (
            half_up == math.copysign(math.floor(abs(mean) + Fraction(1, 2)), mean) / 1e4
        )
        assert total == sum(groups[group_id]) / 1e4


def test_mean_of_nulls_is_null_and_large_values_do_not_overflow(spark):
    assert evaluate(spark, mean_half_even("x", 2), [None]) == [None]
    assert evaluate(spark, mean_half_up("x", 2), [1e30, 3e30]) == [pytest.approx(2e30)]
