SELECT
    BoroughBlockLot, ComponentPropertyBoroughBlockLots, CondoNumber, AssemblyDistrict, CouncilDistrict,
    CommunityDistrict, Latitude, Longitude, YearBuilt, Address, OwnerName, TaxClass, IsCondoProperty,
    CurrentMarketTotalValue, CurrentTaxableValue, CurrentExemptionValue, SumOfAppliedAbatements, TaxBill,
    EffectiveTaxRate
FROM {{district_bills}}
