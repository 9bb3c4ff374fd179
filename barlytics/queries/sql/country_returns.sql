WITH $latest
SELECT country, round(sum(units) / (100 * count(units))) / 1e2 + 0 AS avg_return_pct,
    round(min(units) / 100) / 1e2 + 0 AS min_return_pct,
    round(max(units) / 100) / 1e2 + 0 AS max_return_pct
FROM (SELECT country, (cumulative_return_pct * 1e4)::BIGINT AS units FROM latest)
GROUP BY country
