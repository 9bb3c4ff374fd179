WITH $features,
outcomes AS (
    SELECT *, (lead(close, 7) OVER days / nullif(close, 0) - 1) * 100 AS return_7_pct,
        (lead(close, 21) OVER days / nullif(close, 0) - 1) * 100 AS return_21_pct
    FROM enriched
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, if(signal = 'Buy', 'Golden Cross', 'Death Cross') AS kind, close,
    return_7_pct, return_21_pct
FROM outcomes WHERE signal IN ('Buy', 'Sell')
QUALIFY signal <> lag(signal) OVER (PARTITION BY ticker ORDER BY date)
