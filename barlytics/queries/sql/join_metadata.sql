WITH $metadata
SELECT facts.* EXCLUDE (company_name, extracted_at),
    TIMESTAMP '2024-10-01 06:00:00' AS transformed_at, metadata.* EXCLUDE (ticker)
FROM facts JOIN metadata USING (ticker)
