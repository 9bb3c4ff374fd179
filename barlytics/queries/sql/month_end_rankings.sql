WITH $series,
$profiles,
months AS (
    SELECT ticker, date_trunc('month', date) AS first_day, arg_max(close, date) AS month_close
    FROM series WHERE close > 0 GROUP BY ALL
),
changes AS (
    SELECT m.ticker, strftime(m.first_day, '%Y-%m') AS month, m.month_close,
        ((m.month_close / p.month_close - 1) * 100 * 1e4)::BIGINT / 1e4 AS return_pct
    FROM months m
    JOIN months p ON m.ticker = p.ticker AND m.first_day = p.first_day + INTERVAL 1 MONTH
)
SELECT country, month, rank() OVER (PARTITION BY country, month ORDER BY return_pct DESC) AS place,
    ticker, month_close, return_pct
FROM changes JOIN profiles USING (ticker)
QUALIFY place <= 10
