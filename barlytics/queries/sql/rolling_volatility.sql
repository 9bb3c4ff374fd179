WITH $features
SELECT ticker, date, daily_return_pct, volatility_21 FROM enriched
