WITH $latest
SELECT ticker, latest.company_name, country, exchange, facts.signal, count(*) AS signal_count
FROM facts JOIN latest USING (ticker)
WHERE facts.signal IN ('Buy', 'Sell') GROUP BY ALL
ORDER BY ticker, facts.signal
