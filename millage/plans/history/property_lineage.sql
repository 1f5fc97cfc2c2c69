WITH RECURSIVE memberships AS (
    SELECT DISTINCT regexp_replace(parid, '\.0+$', '') AS parid, regexp_replace(condo_number, '\.0+$', '') AS number
    FROM assessments
),
links AS (
    SELECT DISTINCT a.number AS source, b.number AS target FROM memberships AS a JOIN memberships AS b USING (parid)
),
reached(number, origin) AS (
    SELECT number, min(parid) FROM memberships GROUP BY number
    UNION
    SELECT target, origin FROM reached JOIN links ON source = number
),
members AS (
    SELECT parid, coalesce(min(origin), parid) AS lineage_id
    FROM memberships
    LEFT JOIN reached USING (number)
    GROUP BY parid
),
lineages AS (
    SELECT lineage_id, count(DISTINCT parid) AS lineage_parcels, count(DISTINCT number) AS lineage_condo_numbers
    FROM members
    JOIN memberships USING (parid)
    GROUP BY ALL
)
SELECT * FROM members JOIN lineages USING (lineage_id)
