WITH runs AS (SELECT DATE '2024-10-01' AS as_of),
$extracted
SELECT * EXCLUDE (as_of) FROM extracted
