-- What volatility_forecast learns from and scores. x holds the intercept and the predictors.
WITH $features,
outcomes AS (
    SELECT *, lead(date, 21) OVER days AS known_on, lead(volatility_21, 21) OVER days AS future
    FROM enriched
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, known_on, future, [1, ln(volatility_21), ln(price_range_pct)] AS x
FROM outcomes WHERE volatility_21 > 0 AND price_range_pct > 0
ORDER BY ticker, date
