WITH $features
SELECT ticker, count(*) AS n_rows FROM facts GROUP BY ticker HAVING count(*) < 50
