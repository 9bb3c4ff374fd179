WITH $latest
SELECT ticker, company_name, exchange, country, close, cumulative_return_pct, volatility_21, rsi_14,
    signal
FROM latest
ORDER BY cumulative_return_pct DESC NULLS LAST, ticker
