WITH $features
SELECT ticker, date, ma_7, ma_21, signal FROM enriched
