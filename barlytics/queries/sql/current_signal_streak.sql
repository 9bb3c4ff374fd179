WITH $features,
streaks AS (
    SELECT * FROM facts
    WINDOW from_here AS (PARTITION BY ticker ORDER BY date DESC)
    QUALIFY min(signal) OVER from_here = max(signal) OVER from_here
)
SELECT ticker, signal, min(date) AS since_date, count(*) AS days_in_current_signal
FROM streaks GROUP BY ticker, signal
