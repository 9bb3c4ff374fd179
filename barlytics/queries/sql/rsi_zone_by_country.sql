WITH $features,
$profiles
SELECT country, rsi_zone, count(*) AS day_count FROM facts JOIN profiles USING (ticker)
WHERE rsi_zone IS NOT NULL GROUP BY country, rsi_zone
ORDER BY country, day_count DESC, rsi_zone
