SELECT * FROM (
    SELECT count(*) - count(ticker) AS ticker_not_null,
        count(*) - count(company_name) AS company_name_not_null,
        count(*) - count(date) AS date_not_null,
        count(*) - count(close) AS close_not_null,
        count(*) - count(DISTINCT (ticker, date)) AS ticker_date_unique,
        count(DISTINCT (ticker, company_name)) - count(DISTINCT ticker) AS metadata_ticker_unique
    FROM daily_bars
) UNPIVOT (violations FOR constraint_name IN (COLUMNS(*)))
