-- The returns whose quantiles approx_return_quantiles estimates.
WITH $features,
$profiles
SELECT country, strftime(date, '%Y-%m') AS month,
    list(daily_return_pct ORDER BY daily_return_pct) AS returns
FROM facts JOIN profiles USING (ticker) GROUP BY ALL
ORDER BY country, month
