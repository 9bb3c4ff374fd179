WITH $series,
$quotes,
new_bars AS (
    SELECT * FROM (
        SELECT * FROM quotes QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY ticker)
    )
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY date_text DESC) = 1
),
factors AS (
    SELECT ticker, prices[(len(prices) + 1) // 2] AS price_factor,
        volumes[(len(volumes) + 1) // 2] AS volume_factor
    FROM (
        SELECT ticker,
            list_sort(list(n.close / o.close) FILTER (n.close > 0 AND o.close > 0)) AS prices,
            list_sort(list(n.volume / o.volume) FILTER (n.volume > 0 AND o.volume > 0)) AS volumes
        FROM new_bars n JOIN series o USING (ticker, date)
        GROUP BY ticker
    )
)
SELECT ticker, date, 'vendor' AS source, open, high, low, close, volume, price_factor, volume_factor
FROM new_bars LEFT JOIN factors USING (ticker)
UNION ALL
SELECT ticker, date, 'archive', open * coalesce(price_factor, 1), high * coalesce(price_factor, 1),
    low * coalesce(price_factor, 1), close * coalesce(price_factor, 1),
    if(volume_factor IS NULL, volume, try_cast(trunc(volume * volume_factor) AS BIGINT)),
    price_factor, volume_factor
FROM series ANTI JOIN new_bars USING (ticker, date) LEFT JOIN factors USING (ticker)
