WITH matches AS (
    SELECT
        query_id,
        bbl,
        address,
        round(2 * 6371008.8 * asin(sqrt(
            sin(radians(latitude - focus_lat) / 2) ** 2
            + cos(radians(focus_lat)) * cos(radians(latitude)) * sin(radians(longitude - focus_lon) / 2) ** 2
        )))::BIGINT AS distance_m
    FROM {{tidy_queries}}
    JOIN {{tidy_lots}} ON left(address, 3) = left(query_text, 3) AND starts_with(address, query_text)
    WHERE length(query_text) >= 3
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY distance_m NULLS LAST, bbl)::INTEGER AS match_rank,
    bbl,
    address,
    distance_m
FROM matches
QUALIFY match_rank <= 5
