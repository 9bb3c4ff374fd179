WITH $file_bars
SELECT 'archive' AS feed, * FROM daily_bars
UNION ALL
SELECT 'files', * EXCLUDE (file_id, line_no) FROM file_bars
