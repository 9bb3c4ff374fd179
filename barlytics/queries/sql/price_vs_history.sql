WITH $metadata
SELECT ticker, metadata.company_name, country, close AS latest_close,
    avg_close AS historical_avg_close,
    round(((close - avg_close) * 1e4)::BIGINT * 1e4 / nullif((avg_close * 1e4)::BIGINT, 0))
        / 1e2 + 0 AS pct_vs_avg,
    total_records AS trading_days
FROM facts JOIN metadata USING (ticker)
WHERE date = last_date
ORDER BY pct_vs_avg DESC NULLS LAST, ticker
