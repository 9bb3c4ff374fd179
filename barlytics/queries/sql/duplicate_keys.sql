SELECT ticker, date, count(*) - 1 AS extra_rows, count(DISTINCT extracted_at) AS versions
FROM daily_bars GROUP BY ticker, date HAVING count(*) > 1
