WITH active AS (
    SELECT
        regexp_replace(parid, '\.0+$', '') AS parid,
        case_id,
        taxyr || '-' || period AS name,
        taxyr::INTEGER * 4 + period[1]::INTEGER AS quarter,
        sum(appliedabt) AS amount
    FROM abatements
    WHERE parid IS NOT NULL AND case_id IS NOT NULL AND taxyr SIMILAR TO '[0-9]{4}' AND period SIMILAR TO '[1-4]Q'
    GROUP BY ALL
    HAVING amount > 0
),
runs AS (
    SELECT *, count(*) FILTER (gap > 1) OVER (PARTITION BY parid, case_id ORDER BY quarter) AS run
    FROM (SELECT *, quarter - lag(quarter) OVER (PARTITION BY parid, case_id ORDER BY quarter) AS gap FROM active)
)
SELECT
    parid,
    case_id,
    min(name) AS first_quarter,
    max(name) AS last_quarter,
    count(*)::INTEGER AS quarters,
    sum(amount)::DECIMAL(18, 2) AS abated
FROM runs
GROUP BY parid, case_id, run
