WITH $metadata
SELECT * FROM etl_audit_log
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM etl_audit_log), 'load',
    TIMESTAMP '2024-10-01 06:00:00', sum(total_records)::BIGINT,
    to_json(list(ticker ORDER BY ticker))::VARCHAR, 'SUCCESS',
    'Replaced both tables with ' || count(*) || ' tickers.'
FROM metadata
