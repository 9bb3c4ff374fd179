WITH $features
SELECT ticker, date, price_range, price_range_pct FROM enriched
