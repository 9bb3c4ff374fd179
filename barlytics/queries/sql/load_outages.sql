WITH runs AS (
    SELECT *, lead(run_timestamp) OVER (ORDER BY run_id) AS next_run_at,
        row_number() OVER (ORDER BY run_id)
            - row_number() OVER (PARTITION BY status = 'SUCCESS' ORDER BY run_id) AS stretch
    FROM etl_audit_log
)
SELECT min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS failed_runs,
    arg_min(run_timestamp, run_id) AS started_at,
    arg_max_null(next_run_at, run_id) AS recovered_at,
    arg_min_null(notes, run_id) AS first_error
FROM runs WHERE status <> 'SUCCESS' GROUP BY stretch
