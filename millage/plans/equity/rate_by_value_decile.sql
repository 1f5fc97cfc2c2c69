SELECT
    TaxClass,
    (10 * (place - 1) // class_size + 1)::INTEGER AS decile,
    count(*) AS properties,
    sum(CurrentMarketTotalValue)::BIGINT AS market_value,
    sum(TaxBill)::DECIMAL(28, 2) AS tax_total,
    sum(TaxBill)::DOUBLE / sum(CurrentMarketTotalValue) AS pooled_rate,
    min(CurrentMarketTotalValue) AS min_value,
    max(CurrentMarketTotalValue) AS max_value,
    quantile_disc(EffectiveTaxRate, 0.5) AS median_rate
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY TaxClass ORDER BY CurrentMarketTotalValue, property_key) AS place,
        count(*) OVER (PARTITION BY TaxClass) AS class_size
    FROM {{valued_bills}}
    WHERE TaxClass IS NOT NULL
)
GROUP BY ALL
