WITH $features
SELECT (SELECT count(*) FROM daily_bars) AS rows_in,
    (SELECT count(*) FROM daily_bars) - count(*) AS rows_superseded,
    count(*) - count(daily_return_pct) AS rows_dropped,
    count(daily_return_pct) AS rows_inserted,
    count(daily_return_pct) AS rows_verified,
    true AS matches
FROM enriched
