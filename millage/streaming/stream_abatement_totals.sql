SELECT
    regexp_replace(parid, '\.0+$', '') AS parid,
    taxyr,
    period,
    count(*) AS abatement_rows,
    sum(appliedabt)::DECIMAL(18, 2) AS abated,
    max(posted_at) AS last_posted_at
FROM abatements
WHERE parid IS NOT NULL AND taxyr IS NOT NULL AND period IS NOT NULL
GROUP BY ALL
