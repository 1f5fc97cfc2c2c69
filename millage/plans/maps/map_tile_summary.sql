WITH rated AS (
    SELECT
        zoom,
        tile_x,
        tile_y,
        count(*) AS properties,
        sum(CurrentMarketTotalValue)::BIGINT AS market_value,
        sum(TaxBill)::DECIMAL(28, 2) AS tax_total,
        round(((tax_total * 1000000000)::HUGEINT // market_value) / 10) / 1e8 + 0 AS EffectiveTaxRate
    FROM {{bill_tiles}}
    WHERE TaxBill IS NOT NULL AND CurrentMarketTotalValue > 0
    GROUP BY zoom, tile_x, tile_y
)
SELECT zoom, tile_x, tile_y, properties, market_value, tax_total, EffectiveTaxRate AS pooled_rate, colour
FROM {{rate_bands}}
