WITH $quotes
SELECT ticker, extracted_at, date_text AS date, open, high, low, close FROM quotes
