WITH centres AS (
    SELECT *
    FROM {{permalinks_decode}}
    WHERE bbl IS NULL AND lat BETWEEN 40.40309 AND 41.20 AND lng BETWEEN -74.47253 AND -73.56091
),
nearest AS (
    SELECT
        link_id,
        property_key,
        round(2 * 6371008.8 * asin(sqrt(
            sin(radians(Latitude - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(Latitude)) * sin(radians(Longitude - lng) / 2) ** 2
        )))::BIGINT AS distance_m,
        EffectiveTaxRate
    FROM centres
    JOIN {{mapped_bills}} ON Latitude BETWEEN lat - 0.001 AND lat + 0.001
    WHERE distance_m <= 100
    QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY distance_m, property_key) = 1
)
SELECT link_id, property_key, distance_m, EffectiveTaxRate FROM centres LEFT JOIN nearest USING (link_id)
