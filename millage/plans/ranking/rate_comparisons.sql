-- Expects a table cut_points(TaxClass, position, cut_point).
WITH bills AS (SELECT property_key, TaxClass, EffectiveTaxRate FROM {{located_bills}}),
places AS (
    SELECT
        property_key,
        coalesce(min(position) FILTER (cut_point >= EffectiveTaxRate), count(*))::INTEGER AS place,
        place / count(*) * 100 AS percentile
    FROM bills
    JOIN cut_points ON bills.TaxClass::VARCHAR = cut_points.TaxClass::VARCHAR
    WHERE EffectiveTaxRate IS NOT NULL
    GROUP BY property_key
)
SELECT
    bills.*,
    place AS position,
    percentile,
    CASE percentile < 50 WHEN true THEN 'lower' WHEN false THEN 'higher' END AS direction,
    round(if(percentile < 50, 100 - percentile, percentile))::INTEGER AS share,
    CASE percentile < 50 WHEN true THEN '#137900' WHEN false THEN '#F12F4D' END AS comparison_colour
FROM bills
LEFT JOIN places USING (property_key)
