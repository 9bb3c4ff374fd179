WITH days AS (
    SELECT DISTINCT ticker, exchange, date FROM daily_bars JOIN ticker_universe USING (ticker)
    WHERE exchange IS NOT NULL
),
spans AS (
    SELECT ticker, exchange, min(date) AS first_day, max(date) AS last_day FROM days GROUP BY ALL
),
grid AS (
    SELECT ticker, exchange, date, days.date IS NULL AS missed,
        count(days.date) OVER (PARTITION BY ticker ORDER BY date) AS days_so_far
    FROM spans JOIN (SELECT DISTINCT exchange, date FROM days) USING (exchange)
    LEFT JOIN days USING (ticker, exchange, date)
    WHERE date BETWEEN first_day AND last_day
)
SELECT ticker, exchange, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions_missed
FROM grid WHERE missed GROUP BY ticker, exchange, days_so_far
