WITH $latest
SELECT rank() OVER (ORDER BY cumulative_return_pct DESC NULLS LAST) AS place,
    ticker, company_name, country, exchange, cumulative_return_pct
FROM latest
ORDER BY place, ticker
