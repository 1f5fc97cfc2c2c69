WITH links AS (SELECT DISTINCT link_id, fragment FROM permalinks),
settings AS (
    SELECT link_id, generate_subscripts(found, 1) AS place, unnest(found) AS setting
    FROM (SELECT link_id, regexp_extract_all(fragment, '[#|&][^=]+=[^&]+') AS found FROM links WHERE fragment ^@ '#!')
),
numbers AS (
    SELECT
        link_id,
        regexp_extract(setting, '^.!?([^=]*)', 1) AS name,
        try_cast(regexp_extract(
            setting, '^[^=]*=[\s\v\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1
        ) AS DOUBLE) AS number
    FROM settings
    QUALIFY row_number() OVER (PARTITION BY link_id, name ORDER BY place DESC) = 1
)
SELECT
    link_id,
    coalesce(max(number) FILTER (name = 'lat'), 40.76114) AS lat,
    coalesce(max(number) FILTER (name = 'lng'), -73.95083) AS lng,
    coalesce(max(number) FILTER (name = 'zoom'), 14.5) AS zoom,
    (max(number) FILTER (name = 'bbl' AND number > 0 AND number < 1e15 AND number % 1 = 0))::BIGINT::VARCHAR AS bbl
FROM links
LEFT JOIN (FROM numbers WHERE number <> 0 AND isfinite(number)) USING (link_id)
GROUP BY link_id
