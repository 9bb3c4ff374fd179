WITH $features
SELECT ticker, date, close, daily_return_pct, ma_7, ma_21, rsi_14, volatility_21, signal, rsi_zone
FROM facts
ORDER BY ticker, date LIMIT 5
