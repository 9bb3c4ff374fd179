WITH $quotes
SELECT * EXCLUDE (date_text),
    min(extracted_at) OVER (PARTITION BY ticker, date) AS first_extracted_at
FROM quotes WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY extracted_at DESC, date_text DESC) = 1
