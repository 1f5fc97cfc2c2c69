-- Each known name on the billed roll or in the lot file, with the parcel that it stands on.
SELECT DISTINCT
    source,
    regexp_replace(parid, '\.0+$', '') AS parcel,
    upper(trim(regexp_replace(owner, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) AS owner_name
FROM (
    SELECT 'roll' AS source, parid, owner FROM assessments WHERE year = '2026' AND period = '3'
    UNION ALL
    SELECT 'lots', bbl, ownername FROM lots
)
WHERE owner_name NOT IN ('', 'OWNER UNLISTED')
