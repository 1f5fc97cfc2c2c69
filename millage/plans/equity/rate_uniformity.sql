SELECT
    TaxClass,
    CommunityDistrict,
    count(*) AS properties,
    median_rate,
    100 * avg(abs(EffectiveTaxRate - median_rate)) / median_rate AS dispersion,
    avg(EffectiveTaxRate) / weighted_avg(EffectiveTaxRate, CurrentMarketTotalValue) AS price_differential
FROM (
    SELECT *, quantile_disc(EffectiveTaxRate, 0.5) OVER (PARTITION BY TaxClass, CommunityDistrict) AS median_rate
    FROM {{valued_bills}}
    WHERE TaxClass IS NOT NULL AND CommunityDistrict IS NOT NULL AND EffectiveTaxRate > 0
)
GROUP BY TaxClass, CommunityDistrict, median_rate
