$quotes,
-- The bars of a run at 06:00 on each day in `runs`.
newest_quotes AS (
    SELECT DISTINCT as_of, quotes.*
    FROM quotes JOIN runs ON extracted_at <= as_of + INTERVAL 6 HOUR
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY as_of, ticker)
),
extracted AS (
    SELECT as_of, ticker, company_name, date, open, high, low, close, volume, dividends,
        stock_splits, as_of + INTERVAL 6 HOUR AS extracted_at
    FROM newest_quotes JOIN ticker_universe USING (ticker)
    WHERE date >= as_of - 365 AND date < as_of
)
