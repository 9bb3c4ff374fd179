WITH $features
SELECT rsi_zone, count(*) AS n_rows FROM facts WHERE rsi_zone IS NOT NULL GROUP BY rsi_zone
ORDER BY n_rows DESC, rsi_zone
