WITH $latest,
days AS (
    SELECT *, rank() OVER (PARTITION BY ticker ORDER BY abs(daily_return_pct) DESC) AS move_rank,
        signal <> lag(signal) OVER (PARTITION BY ticker ORDER BY date)
            OR date = max(date) OVER (PARTITION BY ticker) AS logged
    FROM facts JOIN profiles USING (ticker)
)
SELECT unnest(['portfolio_snapshot', 'best_performers', 'worst_performers', 'current_rsi',
    'volatility_ranking', 'price_vs_history']) AS report, count(*) AS n_rows FROM latest
UNION ALL SELECT unnest(['country_returns', 'country_volatility']), count(DISTINCT country)
FROM latest
UNION ALL SELECT 'rsi_zone_by_country', count(DISTINCT (country, rsi_zone)) FROM days
WHERE rsi_zone IS NOT NULL
UNION ALL SELECT 'monthly_return_trend', count(DISTINCT (country, last_day(date))) FROM days
UNION ALL SELECT 'signal_counts', count(DISTINCT (ticker, signal)) FROM days
WHERE signal IN ('Buy', 'Sell')
UNION ALL SELECT 'top_moves', count(*) FROM days WHERE move_rank <= 3
UNION ALL SELECT 'signal_change_log', count(*) FROM days WHERE logged
