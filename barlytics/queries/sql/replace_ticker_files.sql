WITH runs AS (SELECT DATE '2024-10-01' AS as_of),
$extracted,
$series,
stored AS (
    SELECT ticker, date, close, true AS replaced FROM extracted
    UNION ALL
    SELECT ticker, date, close, false FROM series ANTI JOIN extracted USING (ticker)
)
SELECT ticker, replace(ticker, '.', '_') AS file_key, replaced, count(*) AS n_rows,
    min(date) AS first_date, max(date) AS last_date, sum((close * 1e4)::BIGINT) / 1e4 AS close_sum
FROM stored GROUP BY ticker, replaced
