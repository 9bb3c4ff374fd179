WITH $quotes
SELECT ticker, extracted_at, date_text, date FROM quotes
