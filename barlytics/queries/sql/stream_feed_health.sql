SELECT date_trunc('hour', extracted_at) AS hour_start, coalesce(exchange, 'Unknown') AS exchange,
    count(*) AS n_rows, count(DISTINCT (ticker, extracted_at)) AS n_extracts,
    count(*) FILTER (close IS NULL OR isnan(close)) AS missing_closes,
    count(*) FILTER (close <= 0) AS nonpositive_closes,
    count(*) FILTER (try_cast(left(date, 10) AS DATE)::VARCHAR IS DISTINCT FROM left(date, 10))
        AS bad_dates
FROM vendor_quotes LEFT JOIN ticker_universe USING (ticker)
GROUP BY ALL
