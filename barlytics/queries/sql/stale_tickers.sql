WITH days AS (SELECT ticker, exchange, date FROM daily_bars JOIN ticker_universe USING (ticker)),
ends AS (SELECT ticker, exchange, max(date) AS last_date FROM days GROUP BY ALL)
SELECT ticker, exchange, last_date, count(*) AS sessions_behind
FROM ends JOIN (SELECT DISTINCT exchange, date FROM days) USING (exchange)
WHERE date > last_date GROUP BY ALL
