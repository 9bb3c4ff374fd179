WITH $file_bars,
current_files AS (
    SELECT * FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
raw_rows AS (
    SELECT 'transform_bars' AS job, *, extracted_at AS version FROM daily_bars
    UNION ALL BY NAME
    SELECT 'transform_bar_files' AS job, file_bars.*, landed_at AS version
    FROM file_bars JOIN current_files USING (file_id) WHERE accepted
),
fact_rows AS (
    SELECT job, ticker FROM (
        SELECT * FROM raw_rows WHERE ticker IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY job, ticker, date ORDER BY version DESC, file_id DESC, line_no DESC
        ) = 1
    )
    QUALIFY close IS NOT NULL AND lag(close) OVER (PARTITION BY job, ticker ORDER BY date) <> 0
),
null_counts AS (
    SELECT * FROM (
        SELECT job, count(*) AS total,
            count(*) - count(COLUMNS(* EXCLUDE (job, version, file_id, line_no)))
        FROM raw_rows GROUP BY job
    )
    UNPIVOT (n_nulls FOR column_name IN (ticker, company_name, date, open, high, low, close,
        volume, dividends, stock_splits, extracted_at))
)
SELECT job, 'nonpositive_close' AS finding, ticker AS subject, count(*) AS n_rows
FROM raw_rows WHERE close <= 0 AND ticker IS NOT NULL GROUP BY job, ticker
UNION ALL
SELECT job, 'high_null_column', column_name, n_nulls
FROM null_counts WHERE (n_nulls * 1e4 / total)::BIGINT > 500
UNION ALL
SELECT job, 'thin_series', ticker, count(*) FROM fact_rows GROUP BY job, ticker HAVING count(*) < 50
