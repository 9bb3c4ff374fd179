WITH $series,
priced AS (
    SELECT ticker, max(date) AS date, arg_max(close, date) AS close
    FROM series WHERE close > 0 GROUP BY ticker
),
paid AS (
    SELECT p.*, count(s.dividends) AS payments,
        (coalesce(sum(s.dividends), 0) * 1e6)::BIGINT / 1e6 AS dividends
    FROM priced p LEFT JOIN series s
        ON s.ticker = p.ticker AND s.date BETWEEN p.date - 364 AND p.date AND s.dividends > 0
    GROUP BY ALL
)
SELECT *, (dividends / close * 100 * 1e4)::BIGINT / 1e4 AS yield_pct FROM paid
