SELECT
    property_key,
    BoroughBlockLot,
    count(*) AS members,
    sum(CurrentMarketTotalValue)::BIGINT AS CurrentMarketTotalValue,
    sum(CurrentTaxableValue)::BIGINT AS CurrentTaxableValue,
    sum(CurrentExemptionValue)::BIGINT AS CurrentExemptionValue,
    sum(SumOfAppliedAbatements)::DECIMAL(28, 2) AS SumOfAppliedAbatements,
    sum(net_tax)::DECIMAL(28, 4) AS net_tax
FROM {{property_members}}
GROUP BY property_key, BoroughBlockLot
