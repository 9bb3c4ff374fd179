WITH mentions AS (
    SELECT DISTINCT run_id, run_timestamp, status = 'SUCCESS' AS ok,
        unnest(try_cast(try_cast(tickers AS JSON) AS VARCHAR[])) AS ticker
    FROM etl_audit_log
),
marked AS (SELECT *, max(run_id) FILTER (ok) OVER (PARTITION BY ticker) AS last_ok FROM mentions)
SELECT ticker, count(*) FILTER (ok) AS successes, max(last_ok) AS last_success_run_id,
    max(run_timestamp) FILTER (run_id = last_ok) AS last_success_at,
    count(*) FILTER (NOT ok AND (last_ok IS NULL OR run_id > last_ok)) AS failures_since
FROM ticker_universe LEFT JOIN marked USING (ticker)
GROUP BY ticker
