SELECT
    link_id,
    level,
    count(property_key) AS properties,
    coalesce(sum(CurrentMarketTotalValue), 0)::BIGINT AS market_value,
    coalesce(sum(TaxBill), 0)::DECIMAL(28, 2) AS tax_total
FROM (SELECT *, least(greatest(floor(zoom), 13), 22)::INTEGER AS level FROM {{permalinks_decode}})
LEFT JOIN {{mapped_bills}}
    ON Longitude BETWEEN lng - 720 / 2 ** level AND lng + 720 / 2 ** level
    AND Latitude BETWEEN lat - 400 / 2 ** level AND lat + 400 / 2 ** level
GROUP BY link_id, level
