WITH $usable_returns
SELECT a.country AS country_a, b.country AS country_b, count(*) AS common_days,
    nullif(corr(a.market_return_pct, b.market_return_pct), 'NaN'::DOUBLE) AS correlation
FROM market_returns a JOIN market_returns b ON a.date = b.date AND a.country < b.country
GROUP BY country_a, country_b
