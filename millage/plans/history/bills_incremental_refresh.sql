WITH tentative_roll AS (SELECT * REPLACE ('3' AS period) FROM assessments WHERE period = '1'),
earlier AS (WITH assessments AS (FROM tentative_roll) SELECT * FROM {{estimated_tax_bills}}),
later AS {{estimated_tax_bills}},
gone AS (SELECT coalesce(CondoNumber, BoroughBlockLot) AS property_key, * FROM (FROM earlier EXCEPT FROM later)),
come AS (SELECT coalesce(CondoNumber, BoroughBlockLot) AS property_key, * FROM (FROM later EXCEPT FROM earlier))
SELECT
    property_key,
    CASE WHEN gone.Longitude IS NULL THEN 'insert' WHEN come.Longitude IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    gone.TaxBill AS old_bill,
    come.TaxBill AS new_bill,
    gone.EffectiveTaxRate AS old_rate,
    come.EffectiveTaxRate AS new_rate
FROM gone
FULL JOIN come USING (property_key)
