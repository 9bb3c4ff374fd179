WITH newest AS (
    SELECT DISTINCT * FROM vendor_quotes
    WHERE extracted_at <= TIMESTAMP '2024-10-01 06:00:00'
        AND ticker IN (SELECT ticker FROM ticker_universe)
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY ticker)
)
SELECT * FROM (SELECT * REPLACE (try_cast(left(date, 10) AS DATE) AS date) FROM newest)
WHERE date BETWEEN DATE '2023-10-02' AND DATE '2024-09-30'
