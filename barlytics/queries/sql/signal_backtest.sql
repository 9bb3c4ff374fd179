WITH $features,
days AS (
    SELECT ticker, lag(signal) OVER by_date AS standing,
        close / nullif(lag(close) OVER by_date, 0) AS growth
    FROM enriched
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, count(*) AS n_days, count(*) FILTER (standing = 'Buy') AS days_invested,
    (coalesce(product(growth) FILTER (standing = 'Buy'), 1) - 1) * 100 AS on_signal_pct,
    (product(growth) - 1) * 100 AS buy_and_hold_pct
FROM days WHERE standing <> 'Insufficient Data' AND abs((growth - 1) * 100) < 50
GROUP BY ticker
