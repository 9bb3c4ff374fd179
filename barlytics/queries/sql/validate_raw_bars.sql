WITH $null_shares,
findings (check_name, severity, violations) AS (
    SELECT 'missing_columns', 'fatal', 8 - count(*) FROM (DESCRIBE daily_bars)
    WHERE column_name
        IN ('ticker', 'company_name', 'date', 'open', 'high', 'low', 'close', 'volume')
    UNION ALL SELECT 'empty_input', 'fatal', (count(*) = 0)::BIGINT FROM daily_bars
    UNION ALL SELECT 'nonpositive_close', 'warning', count(*) FROM daily_bars WHERE close <= 0
    UNION ALL SELECT 'high_null_columns', 'warning', count(*) FROM null_shares WHERE null_pct > 5
)
SELECT *, violations = 0 AS passed FROM findings
