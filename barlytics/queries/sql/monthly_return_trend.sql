WITH $features,
$profiles
SELECT country, strftime(date, '%Y-%m') AS month,
    round(sum((daily_return_pct * 1e4)::BIGINT) / count(*)) / 1e4 + 0 AS avg_daily_return
FROM facts JOIN profiles USING (ticker) GROUP BY ALL
ORDER BY country, month
