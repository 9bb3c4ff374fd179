WITH $features,
answers AS (
    SELECT 'ticker' AS lookup, * FROM facts WHERE ticker = 'ZORVAQ'
    UNION ALL SELECT 'date', * FROM facts WHERE date = DATE '2024-08-15'
    UNION ALL SELECT 'period', * FROM facts
    WHERE ticker = 'ZORVAQ' AND date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
    UNION ALL SELECT 'screen', * FROM facts
    WHERE signal = 'Buy' AND rsi_zone = 'Overbought'
        AND ticker IN (SELECT ticker FROM ticker_universe WHERE country = 'Valdoria')
)
SELECT lookup, ticker, date, close, daily_return_pct, ma_50, rsi_14, rsi_zone, signal FROM answers
