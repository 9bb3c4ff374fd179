WITH new_rows AS (
    WITH $features
    SELECT * FROM facts
),
old_rows AS (
    WITH series AS (
        SELECT * FROM daily_bars WHERE extracted_at < TIMESTAMP '2024-09-08 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY extracted_at DESC) = 1
    ),
    $indicators
    SELECT * FROM facts
)
SELECT ticker, date,
    CASE WHEN o.ticker IS NULL THEN 'inserted' WHEN n.ticker IS NULL THEN 'deleted'
        ELSE 'updated' END AS change,
    n.close, n.daily_return_pct, n.ma_7, n.ma_21, n.cumulative_return_pct, n.signal
FROM old_rows o FULL JOIN new_rows n USING (ticker, date)
WHERE (o.close, o.daily_return_pct, o.ma_7, o.ma_21, o.cumulative_return_pct, o.signal)
    IS DISTINCT FROM
    (n.close, n.daily_return_pct, n.ma_7, n.ma_21, n.cumulative_return_pct, n.signal)
