WITH $usable_returns,
days AS (
    SELECT *, lag(volume) OVER by_date AS volume_before,
        lead(return_pct) OVER by_date AS next_return
    FROM moves
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
)
SELECT country, volume >= 2 * volume_before AS spike, count(*) AS n_rows,
    avg(abs(next_return)) AS avg_abs_next_return,
    count(*) FILTER (next_return > 0) / count(*) AS up_share
FROM days WHERE volume_before > 0 AND abs(next_return) < 50 GROUP BY country, spike
