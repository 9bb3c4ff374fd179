WITH RECURSIVE $usable_returns,
entries AS (
    SELECT ticker, date, return_pct / sqrt(sum(return_pct * return_pct) OVER own) AS weight
    FROM usable_returns WHERE date BETWEEN DATE '2023-10-02' AND DATE '2024-09-30'
    WINDOW own AS (PARTITION BY ticker)
    QUALIFY count(*) OVER own >= 50 AND bool_or(return_pct <> 0) OVER own
),
listed AS (SELECT * FROM entries JOIN ticker_universe USING (ticker)),
links AS (
    SELECT a.ticker, b.ticker AS peer FROM listed a JOIN listed b USING (exchange, sector, date)
    GROUP BY ALL HAVING sum(a.weight * b.weight) >= 0.8
),
reach (ticker, peer) AS (
    SELECT DISTINCT ticker, ticker FROM entries
    UNION
    SELECT reach.ticker, links.peer FROM reach JOIN links ON reach.peer = links.ticker
)
SELECT ticker, min(peer) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker
