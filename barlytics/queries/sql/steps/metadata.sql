$features,
$profiles,
-- The metadata table after a load of the archive.
metadata AS (
    SELECT ticker, arg_max(company_name, date) AS company_name, exchange, country, sector,
        min(date) AS first_date, max(date) AS last_date, count(*) AS total_records,
        (sum((close * 1e4)::BIGINT) / count(*))::BIGINT / 1e4 AS avg_close,
        (sum(volume) / count(*))::BIGINT::DOUBLE AS avg_volume,
        TIMESTAMP '2024-10-01 06:00:00' AS loaded_at
    FROM facts JOIN profiles USING (ticker)
    GROUP BY ticker, exchange, country, sector
)
