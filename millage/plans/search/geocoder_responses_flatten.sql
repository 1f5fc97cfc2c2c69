WITH replies AS (
    SELECT *, try_cast(body AS JSON) AS reply, reply ->> '$.geocoding.query.text' AS echo
    FROM geocoder_responses
    WHERE http_status BETWEEN 200 AND 299
),
hits AS (
    SELECT response_id, query_id, generate_subscripts(features, 1)::INTEGER AS hit_no, unnest(features) AS hit
    FROM (SELECT *, json_extract(reply, '$.features[*]') AS features FROM replies)
    WHERE regexp_replace(echo, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
        = regexp_replace(text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
)
SELECT
    response_id,
    hit_no,
    query_id,
    concat(
        hit ->> '$.properties.name', ', ', hit ->> '$.properties.neighbourhood', ', ', hit ->> '$.properties.borough'
    ) AS label,
    hit ->> '$.properties.addendum.pad.bbl' AS bbl,
    try_cast(hit ->> '$.geometry.coordinates[0]' AS DOUBLE) AS longitude,
    try_cast(hit ->> '$.geometry.coordinates[1]' AS DOUBLE) AS latitude
FROM hits
