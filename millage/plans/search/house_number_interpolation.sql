WITH texts AS (
    SELECT
        borough,
        upper(trim(regexp_replace(address, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) AS text,
        if(
            latitude BETWEEN 40.40309 AND 41.20 AND longitude BETWEEN -74.47253 AND -73.56091,
            {bbl: regexp_replace(bbl, '\.0+$', ''), lat: latitude, lon: longitude},
            NULL
        ) AS point
    FROM lots
    WHERE borough IS NOT NULL
    UNION ALL
    SELECT NULL, query_text, NULL FROM {{tidy_queries}}
),
numbered AS (
    SELECT
        borough,
        substr(text, instr(text, ' ') + 1) AS street,
        try_cast(replace(split_part(text, ' ', 1), '-', '') AS BIGINT) AS house_number,
        point
    FROM texts
    WHERE regexp_matches(text, '^[0-9]+(-[0-9]+)? ') AND length(replace(split_part(text, ' ', 1), '-', '')) <= 9
),
anchors AS (SELECT borough, street, house_number, min(point) AS point FROM numbered WHERE point IS NOT NULL GROUP BY ALL),
wanted AS (
    SELECT borough, street, house_number FROM numbered WHERE borough IS NOT NULL
    UNION
    SELECT anchors.borough, street, asked.house_number
    FROM numbered AS asked JOIN anchors USING (street)
    WHERE asked.borough IS NULL
),
neighbours AS (
    SELECT
        borough,
        street,
        wanted.house_number,
        max(near.house_number) FILTER (near.house_number < wanted.house_number) AS lower_number,
        min(near.house_number) FILTER (near.house_number > wanted.house_number) AS upper_number,
        arg_max(point, near.house_number) FILTER (near.house_number < wanted.house_number) AS low,
        arg_min(point, near.house_number) FILTER (near.house_number > wanted.house_number) AS high,
        any_value(point) FILTER (near.house_number = wanted.house_number) AS own
    FROM (SELECT *, house_number % 2 AS side FROM wanted) AS wanted
    LEFT JOIN (SELECT *, house_number % 2 AS side FROM anchors) AS near USING (borough, street, side)
    GROUP BY borough, street, wanted.house_number
),
placed AS (
    SELECT
        *,
        (house_number - lower_number) / (upper_number - lower_number) AS share,
        coalesce(low.lat + share * (high.lat - low.lat), low.lat, high.lat) AS latitude,
        coalesce(low.lon + share * (high.lon - low.lon), low.lon, high.lon) AS longitude
    FROM neighbours
)
SELECT
    * EXCLUDE (low, high, own, share),
    round(2 * 6371008.8 * asin(sqrt(
        sin(radians(latitude - own.lat) / 2) ** 2
        + cos(radians(own.lat)) * cos(radians(latitude)) * sin(radians(longitude - own.lon) / 2) ** 2
    )))::BIGINT AS error_m
FROM placed
