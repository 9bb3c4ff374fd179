WITH $features
SELECT ticker, date, close, cumulative_return_pct FROM enriched
