SELECT
    regexp_replace(parid, '\.0+$', '') AS BoroughBlockLot,
    count(*) AS abatement_rows,
    sum(appliedabt)::DECIMAL(18, 2) AS SumOfAppliedAbatements
FROM abatements
WHERE taxyr = '2025' AND period = '2Q'
GROUP BY ALL
