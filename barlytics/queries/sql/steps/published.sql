$extracted,
-- The rows that each successful run loads, and the load that readers see after each run.
loads AS (
    SELECT * FROM extracted
    WHERE as_of NOT IN (
        SELECT as_of FROM extracted GROUP BY as_of, ticker, date HAVING count(*) > 1
    )
    QUALIFY close IS NOT NULL AND lag(close) OVER (PARTITION BY as_of, ticker ORDER BY date) <> 0
),
published AS (
    SELECT as_of, (SELECT max(loads.as_of) FROM loads WHERE loads.as_of <= runs.as_of) AS load_day
    FROM runs
)
