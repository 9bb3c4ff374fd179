WITH $latest,
means AS (
    SELECT ticker,
        round(sum((daily_return_pct * 1e4)::BIGINT) / count(*)) / 1e4 + 0 AS avg_daily_return
    FROM facts GROUP BY ticker
)
SELECT ticker, close AS latest_close, cumulative_return_pct, avg_daily_return,
    volatility_21 AS latest_volatility, signal
FROM latest JOIN means USING (ticker)
