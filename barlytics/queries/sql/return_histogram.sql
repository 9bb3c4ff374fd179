WITH $features
SELECT ticker, floor(daily_return_pct * 2) / 2 AS bin_start, count(*) AS days
FROM facts GROUP BY ALL
