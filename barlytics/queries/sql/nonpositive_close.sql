SELECT ticker, count(*) AS bad_rows FROM daily_bars WHERE close <= 0 GROUP BY ticker
