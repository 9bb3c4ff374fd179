WITH $features
SELECT ticker, date, volume, volume_change_pct FROM enriched
