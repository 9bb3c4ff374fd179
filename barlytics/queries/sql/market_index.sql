WITH $usable_returns
SELECT *, 100 * product(1 + market_return_pct / 100) OVER (PARTITION BY country ORDER BY date)
    AS index_level
FROM market_returns
