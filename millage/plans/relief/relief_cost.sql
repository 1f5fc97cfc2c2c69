SELECT
    coalesce(borough, 'all') AS borough_digit,
    coalesce(TaxClass::VARCHAR, 'all') AS tax_class,
    count(*) AS entries,
    sum(CurrentTaxableValue * tax_rate)::DECIMAL(28, 4) AS gross_tax,
    sum(CurrentExemptionValue * tax_rate)::DECIMAL(28, 4) AS exemption_cost,
    coalesce(sum(SumOfAppliedAbatements), 0)::DECIMAL(28, 4) AS abatement_cost,
    sum(net_tax)::DECIMAL(28, 4) AS net_tax
FROM (SELECT *, left(BoroughBlockLot, 1) AS borough FROM {{parcel_net_tax}} WHERE net_tax IS NOT NULL)
GROUP BY CUBE (borough, TaxClass)
HAVING entries > 0
