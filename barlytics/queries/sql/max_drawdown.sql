WITH $series,
days AS (
    SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak
    FROM series WHERE close > 0
),
troughs AS (
    SELECT ticker, peak, (close / peak - 1) * 100 AS depth, if(close < peak, date, NULL) AS trough
    FROM days
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY depth, date) = 1
)
SELECT ticker, depth AS max_drawdown_pct,
    (SELECT max(date) FROM days d WHERE d.ticker = t.ticker AND date <= trough AND close = t.peak)
        AS peak_date,
    trough AS trough_date,
    (SELECT min(date) FROM days d WHERE d.ticker = t.ticker AND date > trough AND close >= t.peak)
        AS recovery_date
FROM troughs t
