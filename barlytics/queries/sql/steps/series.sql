-- The newest version of each archived bar.
series AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY extracted_at DESC) = 1
)
