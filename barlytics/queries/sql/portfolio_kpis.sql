WITH $latest
SELECT count(*) AS n_tickers, count(*) FILTER (signal = 'Buy') AS current_buy_signals,
    round(sum((volatility_21 * 1e4)::BIGINT) / count(volatility_21)) / 1e4 AS avg_volatility
FROM latest
