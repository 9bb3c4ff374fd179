WITH $quotes,
versions AS (
    SELECT * FROM quotes WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date, extracted_at ORDER BY date_text DESC) = 1
)
SELECT ticker, date, extracted_at, lag(extracted_at) OVER bar AS previous_extracted_at,
    lag(close) OVER bar AS old_close, close AS new_close, new_close / nullif(old_close, 0) AS ratio
FROM versions
WINDOW bar AS (PARTITION BY ticker, date ORDER BY extracted_at)
QUALIFY previous_extracted_at IS NOT NULL AND old_close IS DISTINCT FROM new_close
