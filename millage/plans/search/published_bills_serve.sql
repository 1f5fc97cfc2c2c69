WITH requests AS (
    SELECT 'link' AS channel, link_id AS request_id, bbl, zoom FROM {{permalinks_decode}}
    UNION ALL
    SELECT 'search', query_id, bbl, 17
    FROM address_queries
    LEFT JOIN (SELECT * FROM {{address_match}} WHERE match_rank = 1) USING (query_id)
)
SELECT
    channel,
    request_id,
    bbl,
    property_key,
    TaxBill,
    EffectiveTaxRate,
    report.Address,
    OwnerName,
    class_label,
    bill_text,
    rate_text,
    direction,
    share,
    colour,
    2 * CASE
        WHEN colour IS NULL THEN NULL
        WHEN zoom <= 15.5 THEN 0.5
        WHEN zoom <= 16 THEN 1
        WHEN zoom <= 17 THEN 1.5
        WHEN zoom <= 18 THEN 3
        WHEN zoom <= 18.5 THEN 5
        WHEN zoom <= 19 THEN 10
        ELSE 15
    END::DOUBLE AS radius
FROM requests
LEFT JOIN {{bills_by_key}} USING (bbl)
LEFT JOIN {{property_report}} AS report USING (property_key)
LEFT JOIN (SELECT property_key, colour FROM {{map_layer}}) USING (property_key)
