WITH none_yet AS (SELECT * FROM abatements WHERE false),
at_start AS (WITH abatements AS (FROM none_yet) SELECT property_key, TaxBill AS initial_bill FROM {{located_bills}})
SELECT property_key, initial_bill, SumOfAppliedAbatements, TaxBill, EffectiveTaxRate
FROM {{located_bills}}
JOIN at_start USING (property_key)
