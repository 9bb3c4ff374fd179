"""Models fitted on the series of all tickers.

To avoid look-ahead bias, forecasts train only on examples whose label was known before the
`cutoff`, and score only dates on or after it.
"""

from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.dates import date_literal
from barlytics.functions.formulas import BUY
from barlytics.functions.windows import lead_value
from barlytics.operators.clustering import cluster_label, standardize
from barlytics.operators.indicators import VOLATILITY_WINDOW, enrich_bars
from barlytics.operators.series import MIN_RETURNS, get_valid_returns
from barlytics.session import checkpoint_to_shared_folder, materialize_as_parquet

# Returns and volatilities beyond this percentage are bad ticks that would dominate a fit.
PREDICTOR_LIMIT = 10.0

# Minimum distance of a predicted probability from 0 and 1.
PROBABILITY_MARGIN = 1e-9

# A variance or correlation matrix determinant below this tolerance is treated as 0.
SINGULARITY_TOLERANCE = 1e-12


def cluster_by_risk_return(
    series: DataFrame, k: int = 4, min_days: int = MIN_RETURNS
) -> DataFrame:
    """Group tickers into `k` clusters by mean return and risk. Cluster 0 has the lowest risk."""
    return_stats = (
        get_valid_returns(series)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("days"),
            F.avg("return_pct").alias("mean_return"),
            F.stddev_samp("return_pct").alias("risk"),
        )
    )
    eligible_tickers = checkpoint_to_shared_folder(
        return_stats.filter(F.col("days") >= min_days).drop("days")
    )
    scaled_features = standardize(eligible_tickers, ["mean_return", "risk"])
    return eligible_tickers.withColumn(
        "cluster", cluster_label(eligible_tickers, scaled_features, k)
    )


def predict_next_day_direction(series: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability `p_up` of a higher next close, alongside the actual `went_up`.

    The model is a logistic regression on the day's return, momentum, volatility and signal.
    """
    labeled = enrich_bars(series).withColumns(
        {
            "known_on": lead_value("date"),
            "went_up": (lead_value("daily_return_pct") > 0).cast(schemas.FLAG),
        }
    )
    predictors = {
        "move": _clamp(F.col("daily_return_pct"), -PREDICTOR_LIMIT, PREDICTOR_LIMIT),
        "momentum": F.col("rsi_14"),
        "risk": _clamp(F.col("volatility_21"), 0, PREDICTOR_LIMIT),
        "on_buy": (F.col("signal") == BUY).cast(schemas.NUMBER),
    }
    complete_rows = labeled.dropna(
        subset=["rsi_14", "volatility_21", "went_up"]
    ).withColumns(predictors)
    examples = materialize_as_parquet(
        complete_rows.select(*schemas.BAR_KEY, "known_on", "went_up", *predictors),
        "direction-examples",
    )
    train_df, test_df = _train_test_split(examples, cutoff)
    log_odds = _fit_logistic(train_df, "went_up", [F.col(name) for name in predictors])
    p_up = _clamp(
        1 / (1 + F.exp(-log_odds)), PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN
    )
    return test_df.select(*schemas.BAR_KEY, "went_up", p_up.alias("p_up"))


def forecast_volatility(
    series: DataFrame, cutoff: date, horizon: int = VOLATILITY_WINDOW
) -> DataFrame:
    """Forecast volatility `horizon` rows ahead, alongside the realized value.

    The model is linear in the logarithms of the current volatility and price range. The forecast
    is null if the fit has no unique solution.
    """
    labeled = enrich_bars(series).select(
        *schemas.BAR_KEY,
        "volatility_21",
        "price_range_pct",
        lead_value("volatility_21", horizon).alias("future_volatility"),
        lead_value("date", horizon).alias("known_on"),
    )
    has_positive_predictors = (F.col("volatility_21") > 0) & (
        F.col("price_range_pct") > 0
    )
    train_df, test_df = _train_test_split(
        materialize_as_parquet(
            labeled.filter(has_positive_predictors), "volatility-examples"
        ),
        cutoff,
    )
    log_forecast = _fit_linear(
        train_df.filter(F.col("future_volatility") > 0),
        F.ln("future_volatility"),
        [F.ln("volatility_21"), F.ln("price_range_pct")],
    )
    return test_df.select(
        *schemas.BAR_KEY,
        "volatility_21",
        "future_volatility",
        F.exp(log_forecast).alias("forecast"),
    )


def _train_test_split(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    cutoff_date = date_literal(cutoff)
    return examples.filter(F.col("known_on") < cutoff_date), examples.filter(
        F.col("date") >= cutoff_date
    )


def _fit_logistic(train_df: DataFrame, label: str, predictors: list[Column]) -> Column:
    """Fit a logistic regression and return its log-odds, or 0 if the training set is empty."""
    if train_df.isEmpty():
        return F.lit(0.0)
    assembled = train_df.select(
        label, array_to_vector(F.array(*predictors)).alias("features")
    )
    model = LogisticRegression(labelCol=label, family="binomial").fit(assembled)
    return _linear_predictor(model.intercept, model.coefficients.toArray(), predictors)


def _fit_linear(
    train_df: DataFrame, target: Column, predictors: list[Column]
) -> Column:
    """Return the OLS prediction, fitted from single-pass means and covariances; null if singular."""
    variables = [*predictors, target]
    covariance_exprs = [
        F.array(*[F.covar_pop(x, y) for y in variables]) for x in predictors
    ]
    moments = train_df.agg(
        F.array(*map(F.avg, variables)), F.array(*covariance_exprs)
    ).first()
    means, covariances = (np.array(values, dtype=float) for values in moments)
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    variances = np.diag(cov_xx)
    if not (variances > SINGULARITY_TOLERANCE).all() or (
        np.linalg.det(cov_xx) <= SINGULARITY_TOLERANCE * variances.prod()
    ):
        return F.lit(None).cast(schemas.NUMBER)
    coefficients = np.linalg.solve(cov_xx, cov_xy)
    return _linear_predictor(
        means[-1] - coefficients @ means[:-1], coefficients, predictors
    )


def _linear_predictor(
    intercept: float, coefficients: np.ndarray, predictors: list[Column]
) -> Column:
    terms = (
        x * coef for x, coef in zip(predictors, coefficients.tolist(), strict=True)
    )
    return sum(terms, F.lit(float(intercept)))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
