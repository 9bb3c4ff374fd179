WITH $latest,
measured AS (
    SELECT country, metric, ticker, value
    FROM latest UNPIVOT (value FOR metric IN (cumulative_return_pct, volatility_21))
)
SELECT * FROM (
    SELECT 'country' AS scope, * FROM measured
    UNION ALL SELECT 'overall', 'All', metric, ticker, value FROM measured
)
QUALIFY row_number() OVER (PARTITION BY scope, country, metric ORDER BY value DESC, ticker) = 1
