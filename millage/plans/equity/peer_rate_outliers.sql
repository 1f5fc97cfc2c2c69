SELECT
    property_key,
    tax_block,
    TaxClass,
    EffectiveTaxRate,
    count(*) OVER alike AS peers,
    quantile_disc(EffectiveTaxRate, 0.5) OVER alike AS peer_median,
    EffectiveTaxRate / peer_median AS ratio,
    CASE WHEN EffectiveTaxRate < peer_median / 2 THEN 'low' WHEN EffectiveTaxRate > peer_median * 2 THEN 'high' END
        AS side
FROM {{located_bills}}
WHERE TaxClass IS NOT NULL AND EffectiveTaxRate > 0
WINDOW alike AS (PARTITION BY tax_block, TaxClass)
QUALIFY peers >= 5 AND side IS NOT NULL
