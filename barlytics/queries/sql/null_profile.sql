WITH $null_shares
SELECT *, coalesce(null_pct > 5, false) AS flagged FROM null_shares
