WITH $features
SELECT ticker, date, rsi_14, rsi_zone FROM enriched
