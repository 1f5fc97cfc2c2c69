SELECT
    BoroughBlockLot,
    count(*) AS roll_rows,
    count(DISTINCT (curtaxclass, curmkttot, curtxbtot, curtxbextot)) AS versions,
    coalesce(max(copies), 0) AS lot_rows,
    roll_rows * greatest(lot_rows, 1) AS times_counted
FROM (SELECT *, regexp_replace(parid, '\.0+$', '') AS BoroughBlockLot FROM assessments)
LEFT JOIN (SELECT BoroughBlockLot, count(*) AS copies FROM {{lots_normalize}} GROUP BY ALL) USING (BoroughBlockLot)
WHERE year = '2026' AND period = '3'
GROUP BY BoroughBlockLot
HAVING times_counted > 1
