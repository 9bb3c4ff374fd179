SELECT DISTINCT ticker, company_name, vendor_quotes.* EXCLUDE (ticker)
FROM vendor_quotes JOIN ticker_universe USING (ticker)
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY ticker)
