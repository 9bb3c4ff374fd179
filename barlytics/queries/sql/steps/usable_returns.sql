$series,
$profiles,
-- Unrounded daily returns without implausible moves, and their mean per market and day.
moves AS (
    SELECT *, (close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1) * 100
        AS return_pct
    FROM series JOIN profiles USING (ticker)
),
usable_returns AS (SELECT * FROM moves WHERE return_pct > -50 AND return_pct < 50),
market_returns AS (
    SELECT country, date, count(*) AS n_tickers, avg(return_pct) AS market_return_pct
    FROM usable_returns GROUP BY country, date
)
