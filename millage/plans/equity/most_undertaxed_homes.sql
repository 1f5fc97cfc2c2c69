WITH homes AS (
    SELECT
        *,
        (SELECT cut_point::DECIMAL(18, 8) FROM {{class_cut_points}} WHERE TaxClass = 1 AND position = 50) AS median_rate
    FROM {{district_bills}}
    WHERE TaxClass = 1 AND AssemblyDistrict IS NOT NULL AND EffectiveTaxRate > 0
)
SELECT
    AssemblyDistrict,
    row_number() OVER (PARTITION BY AssemblyDistrict ORDER BY shortfall DESC, property_key)::INTEGER AS shortfall_rank,
    property_key,
    Address,
    CurrentMarketTotalValue,
    TaxBill,
    shortfall
FROM (SELECT *, round(CurrentMarketTotalValue * median_rate - TaxBill, 2)::DECIMAL(18, 2) AS shortfall FROM homes)
WHERE shortfall > 0
QUALIFY shortfall_rank <= 10
