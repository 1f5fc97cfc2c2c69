SELECT
    upper(trim(regexp_replace(OwnerName, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) AS owner_name,
    count(*) AS properties,
    sum(CurrentMarketTotalValue)::BIGINT AS market_value,
    sum(TaxBill)::DECIMAL(28, 2) AS tax_total,
    sum(TaxBill)::DOUBLE / sum(CurrentMarketTotalValue) AS pooled_rate,
    count(DISTINCT CommunityDistrict) AS community_districts,
    rank() OVER (ORDER BY market_value DESC) AS value_rank
FROM {{valued_bills}}
WHERE owner_name NOT IN ('', 'OWNER UNLISTED')
GROUP BY owner_name
