SELECT
    district_kind,
    district,
    TaxClass,
    count(*) AS properties,
    sum(CurrentMarketTotalValue)::BIGINT AS market_value,
    sum(TaxBill)::DECIMAL(28, 2) AS tax_total,
    sum(TaxBill)::DOUBLE / sum(CurrentMarketTotalValue) AS pooled_rate,
    quantile_disc(EffectiveTaxRate, 0.5) AS median_rate
FROM (
    SELECT
        *,
        unnest(['assembly', 'council', 'community']) AS district_kind,
        unnest([AssemblyDistrict, CouncilDistrict, CommunityDistrict]) AS district
    FROM {{district_bills}}
    WHERE TaxBill IS NOT NULL AND CurrentMarketTotalValue > 0
)
GROUP BY ALL
