-- What next_day_direction learns from and scores. x holds the intercept and the predictors.
WITH $features
SELECT ticker, date, lead(date) OVER days AS known_on,
    (lead(daily_return_pct) OVER days > 0)::INT AS went_up,
    [1, greatest(-10, least(10, daily_return_pct)), rsi_14, least(10, volatility_21),
        (signal = 'Buy')::INT] AS x
FROM enriched
WINDOW days AS (PARTITION BY ticker ORDER BY date)
QUALIFY went_up IS NOT NULL AND rsi_14 IS NOT NULL AND volatility_21 IS NOT NULL
ORDER BY ticker, date
