WITH $features
SELECT 'missing_columns' AS check_name, 'fatal' AS severity, 0::BIGINT AS violations
UNION ALL SELECT 'empty_input', 'fatal', (count(*) = 0)::BIGINT FROM facts
UNION ALL SELECT 'duplicate_keys', 'warning', count(*) - count(DISTINCT (ticker, date)) FROM facts
UNION ALL SELECT 'nonpositive_close', 'warning', count(*) FROM facts WHERE close <= 0
UNION ALL SELECT 'null_close', 'info', count(*) FROM facts WHERE close IS NULL
UNION ALL SELECT 'null_daily_return_pct', 'info', count(*) FROM facts WHERE daily_return_pct IS NULL
UNION ALL SELECT 'null_ma_7', 'info', count(*) FROM facts WHERE ma_7 IS NULL
UNION ALL SELECT 'null_rsi_14', 'info', count(*) FROM facts WHERE rsi_14 IS NULL
UNION ALL SELECT 'null_signal', 'info', count(*) FROM facts WHERE signal IS NULL
