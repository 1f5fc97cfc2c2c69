WITH rated AS {{bills_by_key}}
SELECT
    link_id,
    bbl,
    zoom,
    found IS TRUE AS found,
    Address,
    TaxBill,
    EffectiveTaxRate,
    colour,
    2 * CASE
        WHEN found IS NULL THEN NULL
        WHEN zoom <= 15.5 THEN 0.5
        WHEN zoom <= 16 THEN 1
        WHEN zoom <= 17 THEN 1.5
        WHEN zoom <= 18 THEN 3
        WHEN zoom <= 18.5 THEN 5
        WHEN zoom <= 19 THEN 10
        ELSE 15
    END::DOUBLE AS radius
FROM {{permalinks_decode}}
LEFT JOIN {{rate_bands}} USING (bbl)
