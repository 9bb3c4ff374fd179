WITH stages (stage, as_of) AS (
    VALUES ('before', DATE '2024-09-30'), ('stopped', DATE '2024-09-30'),
        ('restarted', DATE '2024-10-01')
),
runs AS (SELECT DISTINCT as_of FROM stages),
$published
SELECT stage, ticker, count(*) AS fact_rows, max(date) AS last_date,
    arg_max(close, date) AS last_close, count(*) AS total_records, max(extracted_at) AS loaded_at
FROM stages JOIN published USING (as_of) JOIN loads ON loads.as_of = load_day
GROUP BY stage, ticker
