WITH $features
SELECT ticker, date, indicator, value
FROM facts UNPIVOT (value FOR indicator IN (close, ma_7, ma_21, ma_50, rsi_14, volatility_21))
