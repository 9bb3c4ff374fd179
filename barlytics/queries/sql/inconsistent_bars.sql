WITH $series
SELECT ticker, date, rule, open, high, low, close, volume
FROM series, LATERAL (
    VALUES ('high_below_low', high < low),
        ('open_outside_range', open < low OR open > high),
        ('close_outside_range', close < low OR close > high),
        ('negative_volume', volume < 0),
        ('range_without_volume', volume = 0 AND high > low)
) AS rules (rule, broken)
WHERE broken
