SELECT count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
    min(date) AS first_date, max(date) AS last_date,
    coalesce(list(DISTINCT ticker ORDER BY ticker), []) AS tickers
FROM daily_bars
