WITH runs (as_of) AS (VALUES (DATE '2024-09-26'), (DATE '2024-10-01')),
$published,
tracked AS (SELECT ticker, unnest((SELECT list(as_of) FROM runs)) AS as_of FROM ticker_universe),
found AS (
    SELECT as_of, ticker, count(*) AS bars, count(*) FILTER (close <= 0) AS bad,
        count(*) - count(DISTINCT date) AS repeats
    FROM extracted GROUP BY as_of, ticker
),
loaded AS (SELECT as_of, ticker, count(*) AS facts FROM loads GROUP BY as_of, ticker)
SELECT as_of, ticker, if(as_of IN (SELECT as_of FROM loads), 'SUCCESS', 'FAILED') AS run_status,
    if(bars > 0, 'SUCCESS', 'FAILED') AS extract_status, coalesce(bars, 0) AS n_bars,
    coalesce(bad, 0) AS nonpositive_closes, coalesce(repeats, 0) AS duplicate_bars,
    coalesce(facts, 0) AS rows_loaded, coalesce(facts < 50, false) AS thin
FROM tracked LEFT JOIN found USING (as_of, ticker) LEFT JOIN loaded USING (as_of, ticker)
