WITH $file_bars,
current_files AS (
    SELECT * FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
series AS (
    SELECT file_bars.* FROM file_bars JOIN current_files USING (file_id)
    WHERE accepted AND ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY landed_at DESC, file_id DESC, line_no DESC
    ) = 1
),
$indicators
SELECT facts.*, TIMESTAMP '2024-10-01 06:00:00' AS transformed_at, country, exchange
FROM facts LEFT JOIN ticker_universe USING (ticker)
