WITH parcels AS (
    SELECT
        taxyr,
        abatement_code,
        regexp_replace(parid, '\.0+$', '') AS parid,
        sum(appliedabt)::DECIMAL(18, 2) AS abated,
        count(DISTINCT case_id) AS cases
    FROM abatements
    WHERE parid IS NOT NULL AND taxyr IS NOT NULL AND abatement_code IS NOT NULL AND appliedabt IS NOT NULL
    GROUP BY ALL
)
SELECT
    taxyr,
    abatement_code,
    row_number() OVER (programme ORDER BY abated DESC, parid)::INTEGER AS recipient_rank,
    parid,
    abated,
    cases,
    abated::DOUBLE / nullif(sum(abated) OVER programme, 0) AS programme_share
FROM parcels
WINDOW programme AS (PARTITION BY taxyr, abatement_code)
QUALIFY recipient_rank <= 20
