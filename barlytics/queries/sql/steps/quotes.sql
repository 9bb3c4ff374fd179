-- Every vendor quote, cleaned. An invalid date is null.
quotes AS (
    SELECT ticker,
        if(regexp_matches(q.date, '^\d{4}-\d\d-\d\d'), try_cast(left(q.date, 10) AS DATE), NULL)
            AS date,
        try_cast(open * 1e4 AS BIGINT) / 1e4 AS open,
        try_cast(high * 1e4 AS BIGINT) / 1e4 AS high,
        try_cast(low * 1e4 AS BIGINT) / 1e4 AS low,
        try_cast(close * 1e4 AS BIGINT) / 1e4 AS close,
        coalesce(try_cast(trunc(volume) AS BIGINT), 0) AS volume,
        if(isnan(dividends), NULL, dividends) AS dividends,
        if(isnan(stock_splits), NULL, stock_splits) AS stock_splits,
        extracted_at, q.date AS date_text
    FROM vendor_quotes q
)
