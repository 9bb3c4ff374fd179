WITH $metadata
SELECT * FROM metadata
