-- The indicators of `series`. A cast from DOUBLE to BIGINT rounds halves to even.
changes AS (
    SELECT *,
        (close * 1e4)::BIGINT AS units,
        (close * 1e4)::BIGINT - (lag(close) OVER days * 1e4)::BIGINT AS step,
        ((close / nullif(lag(close) OVER days, 0) - 1) * 100 * 1e4)::BIGINT / 1e4
            AS daily_return_pct,
        ((volume / nullif(lag(volume) OVER days, 0) - 1) * 100 * 1e2)::BIGINT / 1e2
            AS volume_change_pct,
        ((close / nullif(first_value(close) OVER days, 0) - 1) * 100 * 1e4)::BIGINT / 1e4
            AS cumulative_return_pct,
        ((high - low) * 1e4)::BIGINT / 1e4 AS price_range
    FROM series
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
),
rolled AS (
    SELECT *,
        if(count(units) OVER w7 = 7, (sum(units) OVER w7 / 7)::BIGINT / 1e4, NULL) AS ma_7,
        if(count(units) OVER w21 = 21, (sum(units) OVER w21 / 21)::BIGINT / 1e4, NULL) AS ma_21,
        if(count(units) OVER w50 = 50, (sum(units) OVER w50 / 50)::BIGINT / 1e4, NULL) AS ma_50,
        if(count(daily_return_pct) OVER w21 = 21,
            (stddev_samp(daily_return_pct) OVER w21 * 1e4)::BIGINT / 1e4, NULL) AS volatility_21,
        if(count(step) OVER w14 = 14, sum(greatest(step, 0)) OVER w14, NULL)
            / nullif(sum(greatest(-step, 0)) OVER w14, 0) AS strength
    FROM changes
    WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING),
        w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING),
        w21 AS (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING),
        w50 AS (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING)
),
enriched AS (
    SELECT ticker, company_name, date, open, high, low, close, volume, dividends, stock_splits,
        extracted_at, daily_return_pct, ma_7, ma_21, ma_50, volatility_21,
        ((100 - 100 / (1 + strength)) * 1e2)::BIGINT / 1e2 AS rsi_14,
        price_range,
        (price_range / nullif(close, 0) * 100 * 1e4)::BIGINT / 1e4 AS price_range_pct,
        volume_change_pct, cumulative_return_pct,
        (close > ma_50)::INTEGER AS above_ma50,
        CASE WHEN rsi_14 > 70 THEN 'Overbought' WHEN rsi_14 > 50 THEN 'Neutral-High'
            WHEN rsi_14 > 30 THEN 'Neutral-Low' WHEN rsi_14 > 0 THEN 'Oversold' END AS rsi_zone,
        CASE WHEN ma_7 > ma_21 THEN 'Buy' WHEN ma_7 < ma_21 THEN 'Sell'
            WHEN ma_7 = ma_21 THEN 'Hold' ELSE 'Insufficient Data' END AS signal
    FROM rolled
),
facts AS (SELECT * FROM enriched WHERE daily_return_pct IS NOT NULL)
