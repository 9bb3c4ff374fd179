WITH $features,
runs AS (
    SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date,
        row_number() OVER (PARTITION BY ticker ORDER BY date)
            - row_number() OVER (PARTITION BY ticker, rsi_zone ORDER BY date) AS run
    FROM enriched
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, rsi_zone, count(*) AS days,
    if(rsi_zone = 'Oversold', min(rsi_14), max(rsi_14)) AS extreme_rsi,
    max(date) = max(last_date) AS ongoing
FROM runs WHERE rsi_zone IN ('Oversold', 'Overbought') GROUP BY ticker, rsi_zone, run
