WITH $series,
$quotes,
versions AS (
    SELECT * EXCLUDE (company_name), true AS is_stored FROM series
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM quotes WHERE date IS NOT NULL
)
SELECT * EXCLUDE (is_stored, date_text),
    CASE WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY ticker, date) THEN 'updated'
        ELSE 'inserted' END AS action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY extracted_at DESC, is_stored DESC, date_text DESC
) = 1
