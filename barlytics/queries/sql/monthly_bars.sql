WITH $series
SELECT ticker, strftime(date, '%Y-%m') AS month, arg_min(open, date) AS open, max(high) AS high,
    min(low) AS low, arg_max(close, date) AS close, sum(volume)::BIGINT AS volume,
    count(*) AS trading_days
FROM series GROUP BY ALL
