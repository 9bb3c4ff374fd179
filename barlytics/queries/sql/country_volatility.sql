WITH $latest
SELECT country,
    round(sum((volatility_21 * 1e4)::BIGINT) / count(volatility_21)) / 1e4 AS avg_volatility,
    min(volatility_21) AS min_volatility, max(volatility_21) AS max_volatility
FROM latest GROUP BY country
