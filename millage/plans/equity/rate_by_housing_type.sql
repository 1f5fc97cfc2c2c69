SELECT
    borough_digit,
    CASE
        WHEN IsCondoProperty THEN 'condominium'
        WHEN ResidentialUnits = 1 THEN 'one_family'
        WHEN ResidentialUnits BETWEEN 2 AND 3 THEN 'two_to_three'
        WHEN ResidentialUnits BETWEEN 4 AND 10 THEN 'four_to_ten'
        ELSE 'over_ten'
    END AS housing_type,
    count(*) AS properties,
    sum(CurrentMarketTotalValue)::BIGINT AS market_value,
    sum(TaxBill)::DECIMAL(28, 2) AS tax_total,
    sum(TaxBill)::DOUBLE / sum(CurrentMarketTotalValue) AS pooled_rate,
    sum(ResidentialUnits)::BIGINT AS homes,
    sum(TaxBill)::DOUBLE / sum(ResidentialUnits) AS tax_per_home
FROM (SELECT *, unnest([left(lot_key, 1), 'all']) AS borough_digit FROM {{valued_bills}})
WHERE TaxClass IN (1, 2) AND ResidentialUnits >= 1
GROUP BY ALL
