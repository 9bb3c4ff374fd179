WITH $features,
items (section, item, n_rows, first_date, last_date) AS (
    SELECT 'ticker', ticker, count(*), min(date), max(date) FROM facts GROUP BY ticker
    UNION ALL SELECT 'signal', signal, count(*), NULL, NULL FROM facts GROUP BY signal
    UNION ALL SELECT 'rsi_zone', rsi_zone, count(*), NULL, NULL FROM facts GROUP BY rsi_zone
    UNION ALL SELECT 'table', 'stock_prices', count(*), NULL, NULL FROM facts
    UNION ALL SELECT 'table', 'stock_metadata', count(DISTINCT ticker), NULL, NULL FROM facts
    UNION ALL
    SELECT 'dropped_column', unnest(['extracted_at', 'country', 'exchange']), NULL, NULL, NULL
)
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM etl_audit_log) AS run_id, *
FROM items
WHERE item IS NOT NULL AND EXISTS (SELECT 1 FROM facts)
