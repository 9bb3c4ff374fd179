-- The counts that approx_feed_coverage estimates.
SELECT coalesce(day, 'All') AS fetch_day, count(*) AS n_rows, count(DISTINCT ticker) AS tickers,
    count(DISTINCT (ticker, left(date, 10))) AS bars
FROM (SELECT *, extracted_at::DATE::VARCHAR AS day FROM vendor_quotes)
GROUP BY ROLLUP (day)
ORDER BY fetch_day
