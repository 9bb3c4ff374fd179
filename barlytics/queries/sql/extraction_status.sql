WITH runs AS (SELECT DATE '2024-10-01' AS as_of),
$extracted
SELECT ticker, if(count(date) > 0, 'SUCCESS', 'FAILED') AS status, count(date) AS n_rows,
    min(date) AS first_date, max(date) AS last_date,
    6 * count(date) - count(open) - count(high) - count(low) - count(close) - count(dividends)
        - count(stock_splits) AS null_cells,
    count(*) FILTER (close <= 0) AS nonpositive_closes
FROM ticker_universe LEFT JOIN extracted USING (ticker)
GROUP BY ticker
