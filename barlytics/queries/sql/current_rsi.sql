WITH $latest
SELECT ticker, company_name, exchange, country, rsi_14, rsi_zone, signal FROM latest
ORDER BY rsi_14 DESC NULLS LAST, ticker
