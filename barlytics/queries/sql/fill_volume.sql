WITH $quotes
SELECT ticker, extracted_at, date_text AS date, volume FROM quotes
