WITH $quotes,
newest AS (
    SELECT * FROM quotes QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY ticker)
),
series AS (
    SELECT *, NULL AS company_name FROM newest WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY date_text DESC) = 1
),
$indicators
SELECT ticker, extracted_at, date, close, ma_7, ma_21, signal FROM enriched
QUALIFY date = max(date) OVER (PARTITION BY ticker)
