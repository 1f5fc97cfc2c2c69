WITH RECURSIVE homes AS (
    SELECT *
    FROM {{mapped_bills}}
    WHERE TaxClass = 1
        AND EffectiveTaxRate > 0
        AND EffectiveTaxRate <= (SELECT cut_point FROM {{class_cut_points}} WHERE TaxClass = 1 AND position = 25)
),
hops AS (
    SELECT
        a.property_key AS source,
        b.property_key AS target,
        round(2 * 6371008.8 * asin(sqrt(
            sin(radians(b.Latitude - a.Latitude) / 2) ** 2
            + cos(radians(a.Latitude)) * cos(radians(b.Latitude)) * sin(radians(b.Longitude - a.Longitude) / 2) ** 2
        )))::BIGINT AS distance_m
    FROM homes AS a
    JOIN homes AS b ON b.Latitude BETWEEN a.Latitude - 0.0003 AND a.Latitude + 0.0003
    WHERE distance_m <= 30
),
reached(property_key, origin) AS (
    SELECT property_key, property_key FROM homes
    UNION
    SELECT target, origin FROM reached JOIN hops ON source = property_key WHERE origin < target
)
SELECT
    property_key,
    cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    sum(CurrentMarketTotalValue) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_value
FROM homes
JOIN (SELECT property_key, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (property_key)
