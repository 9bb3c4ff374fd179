WITH runs AS (SELECT DATE '2024-10-01' AS as_of),
$extracted,
series AS (SELECT * FROM extracted),
$indicators
SELECT * EXCLUDE (extracted_at), TIMESTAMP '2024-10-01 06:00:00' AS transformed_at,
    TIMESTAMP '2024-10-01 06:00:00' AS loaded_at
FROM facts
WHERE NOT EXISTS (SELECT 1 FROM extracted GROUP BY ticker, date HAVING count(*) > 1)
