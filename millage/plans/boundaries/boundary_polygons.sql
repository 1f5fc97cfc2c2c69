WITH texts AS (
    SELECT *, row_number() OVER (ORDER BY source, assembly_district) AS boundary
    FROM (SELECT 'current' AS source, * FROM districts UNION ALL SELECT 'landed', * FROM {{landed_boundaries}})
),
nested AS (
    SELECT
        * EXCLUDE (the_geom),
        upper(regexp_extract(the_geom, '^\s*(\w+)\s*\(', 1)) AS kind,
        translate(
            regexp_replace(regexp_extract(the_geom, '(?s)\(.*'), '([^\s(),]+)\s+([^\s(),]+)', '[\1,\2]', 'g'),
            '()', '[]'
        ) AS lists,
        try_cast(
            CASE kind WHEN 'MULTIPOLYGON' THEN lists WHEN 'POLYGON' THEN '[' || lists || ']' END AS DOUBLE[][][][]
        ) AS written
    FROM texts
)
SELECT
    source,
    assembly_district,
    boundary,
    if(list_bool_and([len(ring) >= 4 AND ring[1] = ring[-1] FOR ring IN flatten(written)]), written, NULL) AS polygons
FROM nested
