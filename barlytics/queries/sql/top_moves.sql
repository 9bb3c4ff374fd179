WITH $features
SELECT ticker, date, daily_return_pct, volatility_21 FROM facts
QUALIFY rank() OVER (PARTITION BY ticker ORDER BY abs(daily_return_pct) DESC) <= 3
ORDER BY ticker, abs(daily_return_pct) DESC, date
