SELECT
    entry.*,
    tax_rate::DECIMAL(6, 4) AS tax_rate,
    SumOfAppliedAbatements,
    ((CurrentTaxableValue - CurrentExemptionValue) * tax_rate - coalesce(SumOfAppliedAbatements, 0))::DECIMAL(24, 4)
        AS net_tax
FROM {{assessments_normalize}} AS entry
LEFT JOIN {{abatement_totals}} USING (BoroughBlockLot)
LEFT JOIN (VALUES (1, 0.2031), (2, 0.1227), (3, 0.1276), (4, 0.1065)) AS rates(TaxClass, tax_rate) USING (TaxClass)
