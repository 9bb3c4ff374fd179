WITH runs (as_of) AS (VALUES (DATE '2024-09-25'), (DATE '2024-09-26'), (DATE '2024-09-27')),
$published
SELECT (SELECT coalesce(max(run_id), 0) FROM etl_audit_log) + row_number() OVER (ORDER BY p.as_of)
        AS run_id,
    p.as_of + INTERVAL 6 HOUR AS run_timestamp,
    if(load_day = p.as_of, 'SUCCESS', 'FAILED') AS status,
    if(load_day = p.as_of, count(ticker), 0) AS rows_loaded,
    count(ticker) AS fact_rows, count(DISTINCT ticker) AS n_tickers, max(date) AS last_date
FROM published p LEFT JOIN loads ON loads.as_of = load_day
GROUP BY p.as_of, load_day
ORDER BY run_id
