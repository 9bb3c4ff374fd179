WITH $features,
$profiles
SELECT country, date, count(*) AS n_tickers,
    count(*) FILTER (daily_return_pct > 0) AS advancers,
    count(*) FILTER (daily_return_pct < 0) AS decliners,
    count(*) FILTER (above_ma50 = 1) AS n_above_ma50,
    count(*) FILTER (signal = 'Buy') AS n_buy,
    count(*) FILTER (signal = 'Sell') AS n_sell
FROM facts JOIN profiles USING (ticker) GROUP BY country, date
