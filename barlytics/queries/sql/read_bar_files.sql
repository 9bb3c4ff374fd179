WITH $file_bars
SELECT * FROM file_bars
