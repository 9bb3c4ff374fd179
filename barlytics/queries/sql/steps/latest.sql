$features,
$profiles,
-- Each ticker's last fact row.
latest AS (
    SELECT * FROM facts JOIN profiles USING (ticker)
    QUALIFY date = max(date) OVER (PARTITION BY ticker)
)
