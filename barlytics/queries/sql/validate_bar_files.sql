WITH $file_bars
SELECT * EXCLUDE (landed_at) FROM verdicts
