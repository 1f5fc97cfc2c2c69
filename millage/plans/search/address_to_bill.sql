SELECT hit.*, TaxBill, EffectiveTaxRate FROM {{address_match}} AS hit LEFT JOIN {{bills_by_key}} USING (bbl)
