WITH $features
SELECT ticker, date, close, ma_7, ma_21, ma_50, above_ma50 FROM enriched
