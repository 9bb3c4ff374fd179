WITH $features,
logged AS (
    SELECT * FROM facts
    QUALIFY signal <> lag(signal) OVER (PARTITION BY ticker ORDER BY date)
        OR date = max(date) OVER (PARTITION BY ticker)
)
SELECT ticker, signal, date,
    row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS days_in_current_signal
FROM logged
ORDER BY ticker, date DESC
