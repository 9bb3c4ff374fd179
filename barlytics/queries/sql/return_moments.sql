-- The points that risk_return_clusters sorts into groups.
WITH $usable_returns
SELECT ticker, avg(return_pct) AS mean_return, stddev_samp(return_pct) AS risk
FROM usable_returns GROUP BY ticker HAVING count(*) >= 50
ORDER BY ticker
