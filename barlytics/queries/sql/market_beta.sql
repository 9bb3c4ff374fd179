WITH $usable_returns
SELECT ticker, country, count(*) AS n_days,
    try_cast(regr_slope(return_pct, market_return_pct) * 1e6 AS BIGINT) / 1e6 AS beta,
    try_cast(regr_intercept(return_pct, market_return_pct) * 1e6 AS BIGINT) / 1e6 AS alpha_pct
FROM usable_returns JOIN market_returns USING (country, date)
GROUP BY ticker, country HAVING count(*) >= 50
