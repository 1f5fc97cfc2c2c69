SELECT
    regexp_replace(parid, '\.0+$', '') AS parid,
    taxyr,
    (sum(appliedabt) FILTER (period = '1Q'))::DECIMAL(18, 2) AS q1,
    (sum(appliedabt) FILTER (period = '2Q'))::DECIMAL(18, 2) AS q2,
    (sum(appliedabt) FILTER (period = '3Q'))::DECIMAL(18, 2) AS q3,
    (sum(appliedabt) FILTER (period = '4Q'))::DECIMAL(18, 2) AS q4,
    ((q2 IS NULL OR q2 = 0) AND (q1 > 0 OR q3 > 0 OR q4 > 0)) IS TRUE AS missed_by_bill
FROM abatements
WHERE parid IS NOT NULL AND taxyr IS NOT NULL AND period IN ('1Q', '2Q', '3Q', '4Q')
GROUP BY 1, 2
