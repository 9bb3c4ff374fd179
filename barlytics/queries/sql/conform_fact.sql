WITH $features
SELECT * EXCLUDE (extracted_at), TIMESTAMP '2024-10-01 06:00:00' AS transformed_at,
    TIMESTAMP '2024-10-01 06:00:00' AS loaded_at
FROM facts
