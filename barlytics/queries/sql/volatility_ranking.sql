WITH $latest
SELECT rank() OVER (ORDER BY volatility_21 DESC NULLS LAST) AS place,
    ticker, company_name, country, sector, volatility_21
FROM latest
ORDER BY place, ticker
