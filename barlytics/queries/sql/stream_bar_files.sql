WITH $file_bars,
file_names AS (
    SELECT file_name, count(*) AS files_seen, count(*) FILTER (NOT accepted) AS files_rejected,
        last(file_id ORDER BY landed_at, file_id) FILTER (accepted) AS file_id
    FROM verdicts GROUP BY file_name
)
SELECT file_name, files_seen, files_rejected, file_id, count(line_no) AS n_rows,
    count(DISTINCT ticker) AS n_tickers, min(date) AS first_date, max(date) AS last_date
FROM file_names LEFT JOIN file_bars USING (file_id)
GROUP BY ALL
