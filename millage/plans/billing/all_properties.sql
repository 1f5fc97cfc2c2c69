WITH members AS {{property_members}},
totals AS (
    SELECT
        property_key,
        max(BoroughBlockLot) FILTER (NOT IsCondoUnit) AS BoroughBlockLot,
        array_to_string(list_sort(list(BoroughBlockLot)), '|') AS ComponentPropertyBoroughBlockLots,
        max(CondoNumber) AS CondoNumber,
        left(min(BoroughBlockLot), 6) AS tax_block,
        count(*) AS members,
        count(lot_key) > 0 AS has_lot,
        sum(CurrentMarketTotalValue)::BIGINT AS CurrentMarketTotalValue,
        sum(CurrentTaxableValue)::BIGINT AS CurrentTaxableValue,
        sum(CurrentExemptionValue)::BIGINT AS CurrentExemptionValue,
        sum(SumOfAppliedAbatements)::DECIMAL(18, 2) AS SumOfAppliedAbatements,
        sum(net_tax) AS net_tax
    FROM members
    GROUP BY property_key
),
locations AS (
    SELECT
        property_key, lot_key, CouncilDistrict, CommunityDistrict, Latitude, Longitude, YearBuilt, Address, OwnerName,
        ResidentialUnits
    FROM members
    WHERE Longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_key ORDER BY lot_key DESC) = 1
),
classes AS (
    SELECT property_key, TaxClass
    FROM members
    WHERE TaxClass IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_key ORDER BY BoroughBlockLot DESC NULLS LAST, TaxClass DESC) = 1
)
SELECT
    *,
    CondoNumber IS NOT NULL AS IsCondoProperty,
    round(net_tax, 2)::DECIMAL(18, 2) AS TaxBill,
    -- Whole-number division keeps nine exact places, where dividing decimals would go through doubles.
    round(((net_tax * 1000000000)::HUGEINT // nullif(CurrentMarketTotalValue, 0)) / 10) / 1e8 + 0 AS EffectiveTaxRate
FROM totals
LEFT JOIN locations USING (property_key)
LEFT JOIN classes USING (property_key)
