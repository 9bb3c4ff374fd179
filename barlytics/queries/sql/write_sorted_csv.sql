WITH $series
SELECT * FROM series
