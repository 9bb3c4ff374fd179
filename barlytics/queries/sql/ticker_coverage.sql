SELECT ticker, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
    min(date) AS first_date, max(date) AS last_date
FROM daily_bars GROUP BY ticker
ORDER BY ticker
