WITH $quotes,
newest AS (
    SELECT DISTINCT * FROM quotes
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY ticker)
)
SELECT ticker, company_name, newest.* EXCLUDE (ticker, date_text)
FROM newest JOIN ticker_universe USING (ticker)
WHERE date IS NOT NULL
