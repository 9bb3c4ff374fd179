WITH $metadata
SELECT ticker, exchange, country, sector, total_records FROM metadata
