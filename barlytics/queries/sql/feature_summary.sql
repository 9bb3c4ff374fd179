WITH $features
SELECT ticker, count(*) AS trading_days,
    (sum((daily_return_pct * 1e4)::BIGINT) / (100 * count(*)))::BIGINT / 1e2 AS avg_daily_return,
    (sum((volatility_21 * 1e4)::BIGINT) / (100 * count(volatility_21)))::BIGINT / 1e2
        AS avg_volatility,
    (sum((rsi_14 * 1e2)::BIGINT) / count(rsi_14))::BIGINT / 1e2 AS avg_rsi,
    (arg_max(cumulative_return_pct, date) * 100)::BIGINT / 1e2 AS cumulative_return,
    count(*) FILTER (signal = 'Buy') AS buy_signals,
    count(*) FILTER (signal = 'Sell') AS sell_signals
FROM facts GROUP BY ticker
