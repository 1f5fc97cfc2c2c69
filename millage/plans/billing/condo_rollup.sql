SELECT
    CondoNumber, BoroughBlockLot, members, TaxClass, COLUMNS('^Current'),
    SumOfAppliedAbatements, TaxBill, EffectiveTaxRate, Longitude IS NOT NULL AS on_map
FROM {{all_properties}}
WHERE IsCondoProperty
