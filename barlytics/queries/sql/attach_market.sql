WITH $series
SELECT series.*, country, exchange FROM series LEFT JOIN ticker_universe USING (ticker)
