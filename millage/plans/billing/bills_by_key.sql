SELECT BoroughBlockLot AS bbl, true AS found, property_key, Address, TaxBill, EffectiveTaxRate
FROM {{located_bills}}
QUALIFY row_number() OVER (PARTITION BY BoroughBlockLot ORDER BY CondoNumber NULLS FIRST) = 1
