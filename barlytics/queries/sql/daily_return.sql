WITH $features
SELECT ticker, date, close, daily_return_pct FROM enriched
