WITH bills AS (SELECT * FROM {{mapped_bills}} WHERE TaxClass IS NOT NULL AND EffectiveTaxRate > 0),
pairs AS (
    SELECT
        a.property_key,
        b.property_key AS neighbour_key,
        round(2 * 6371008.8 * asin(sqrt(
            sin(radians(b.Latitude - a.Latitude) / 2) ** 2
            + cos(radians(a.Latitude)) * cos(radians(b.Latitude)) * sin(radians(b.Longitude - a.Longitude) / 2) ** 2
        )))::BIGINT AS distance_m,
        round(b.EffectiveTaxRate - a.EffectiveTaxRate, 8) AS rate_gap
    FROM bills AS a
    JOIN bills AS b ON a.TaxClass = b.TaxClass AND b.Latitude BETWEEN a.Latitude - 0.005 AND a.Latitude + 0.005
    WHERE a.property_key <> b.property_key AND distance_m <= 500
)
SELECT
    property_key,
    row_number() OVER (PARTITION BY property_key ORDER BY distance_m, neighbour_key)::INTEGER AS neighbour_rank,
    neighbour_key,
    distance_m,
    rate_gap
FROM pairs
QUALIFY neighbour_rank <= 5
