-- The lines of the landed CSV files, split into fields, and the bars on the well-formed ones.
file_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT file_id, regexp_split_to_array(
            regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM bar_files
    )
),
file_fields AS (
    SELECT file_id, line_no, line,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw,
        len([f FOR f IN raw IF regexp_full_match(f, '"([^"]|"")*')]) > 0 AS unclosed,
        [if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f) FOR f IN raw]
            AS fields
    FROM file_lines
),
headers AS (
    SELECT file_id, [replace(lower(f), ' ', '_') FOR f IN fields] AS header
    FROM file_fields WHERE line_no = 1
),
body_lines AS (
    SELECT file_id, line_no, unclosed OR len(fields) <> len(header) AS malformed,
        [nullif(fields[list_position(header, c)], '') FOR c IN ['ticker', 'company_name', 'date',
            'extracted_at', 'open', 'high', 'low', 'close', 'volume', 'dividends', 'stock_splits']]
            AS texts
    FROM file_fields JOIN headers USING (file_id)
    WHERE line_no > 1 AND line <> ''
),
file_bars AS (
    SELECT file_id, line_no, texts[1] AS ticker, texts[2] AS company_name,
        if(regexp_full_match(texts[3], '\d{4}-\d\d-\d\d'), try_cast(texts[3] AS DATE), NULL)
            AS date,
        numbers[5] AS open, numbers[6] AS high, numbers[7] AS low, numbers[8] AS close,
        try_cast(trunc(numbers[9]) AS BIGINT) AS volume,
        numbers[10] AS dividends, numbers[11] AS stock_splits,
        if(regexp_full_match(texts[4], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
            try_cast(texts[4] AS TIMESTAMP), NULL) AS extracted_at
    FROM (
        SELECT *, [if(regexp_full_match(t, '[0-9.eE+-]+') AND isfinite(try_cast(t AS DOUBLE)),
            try_cast(t AS DOUBLE), NULL) FOR t IN texts] AS numbers
        FROM body_lines WHERE NOT malformed
    )
),
verdicts AS (
    SELECT file_id, file_name, landed_at,
        coalesce(array_to_string([c FOR c IN ['ticker', 'company_name', 'date', 'open', 'high',
            'low', 'close', 'volume'] IF NOT list_contains(header, c)], ','), '')
            AS missing_columns,
        coalesce(n_rows, 0) AS data_rows, coalesce(n_bad, 0) AS bad_lines,
        coalesce(n_nonpositive, 0) AS nonpositive_closes,
        missing_columns = '' AND data_rows > 0 AS accepted
    FROM bar_files JOIN headers USING (file_id)
    LEFT JOIN (
        SELECT file_id, count(*) AS n_rows, count(*) FILTER (close <= 0) AS n_nonpositive
        FROM file_bars GROUP BY file_id
    ) USING (file_id)
    LEFT JOIN (
        SELECT file_id, count(*) AS n_bad FROM body_lines WHERE malformed GROUP BY file_id
    ) USING (file_id)
)
