WITH apartments AS (SELECT * FROM {{valued_bills}} WHERE TaxClass = 2 AND CommunityDistrict IS NOT NULL)
SELECT
    condo.CondoNumber,
    CommunityDistrict,
    condo.CurrentMarketTotalValue AS condo_value,
    condo.EffectiveTaxRate AS condo_rate,
    rental.BoroughBlockLot AS match_bbl,
    rental.CurrentMarketTotalValue AS match_value,
    rental.EffectiveTaxRate AS match_rate,
    round(match_rate - condo_rate, 8) AS rate_gap
FROM (FROM apartments WHERE IsCondoProperty) AS condo
LEFT JOIN (FROM apartments WHERE NOT IsCondoProperty) AS rental USING (CommunityDistrict)
QUALIFY row_number() OVER (PARTITION BY condo.CondoNumber ORDER BY abs(match_value - condo_value), match_bbl) = 1
