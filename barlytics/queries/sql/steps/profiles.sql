-- The market and sector of every archived ticker, listed or not.
profiles AS (
    SELECT ticker, coalesce(exchange, 'Unknown') AS exchange,
        coalesce(country, 'Unknown') AS country, coalesce(sector, 'Unknown') AS sector
    FROM (SELECT DISTINCT ticker FROM daily_bars) LEFT JOIN ticker_universe USING (ticker)
)
