-- The nulls in each column of the archive.
null_shares AS (
    SELECT column_name, null_count,
        (null_count * 1e4 / nullif((SELECT count(*) FROM daily_bars), 0))::BIGINT / 1e2 AS null_pct
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM daily_bars)
    UNPIVOT (null_count FOR column_name IN (ticker, company_name, date, open, high, low, close,
        volume, dividends, stock_splits, extracted_at))
)
