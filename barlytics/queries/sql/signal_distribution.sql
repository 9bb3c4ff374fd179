WITH $features
SELECT signal, count(*) AS n_rows FROM facts GROUP BY signal
ORDER BY n_rows DESC, signal
