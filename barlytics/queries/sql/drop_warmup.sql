WITH $features
SELECT series.*, daily_return_pct FROM series JOIN facts USING (ticker, date)
