WITH $latest
SELECT country, sector, count(*) AS n_tickers, count(*) FILTER (signal = 'Buy') AS buy_tickers,
    round(sum((cumulative_return_pct * 1e4)::BIGINT) / (100 * count(cumulative_return_pct)))
        / 1e2 + 0 AS avg_return_pct,
    round(sum((volatility_21 * 1e4)::BIGINT) / count(volatility_21)) / 1e4 AS avg_volatility
FROM latest GROUP BY country, sector
