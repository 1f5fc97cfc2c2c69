SELECT
    property_key,
    Address,
    OwnerName,
    bill.TaxClass,
    CASE bill.TaxClass
        WHEN 1 THEN 'Residential with up to three units'
        WHEN 2 THEN 'Residential with four or more units'
        WHEN 3 THEN 'Utilities'
        WHEN 4 THEN 'Commercial or industrial'
    END AS class_label,
    if(CurrentMarketTotalValue < 0, '-$', '$') || format('{:,}', abs(CurrentMarketTotalValue)) AS market_text,
    if(TaxBill < 0, '-$', '$') || format('{:,}', round(abs(TaxBill))::BIGINT) AS bill_text,
    coalesce(
        if(bill.EffectiveTaxRate < 0, '-', '')
        || rtrim(rtrim(format('{:,}.{:02}', basis_points // 100, basis_points % 100), '0'), '.') || '%',
        '0.0%'
    ) AS rate_text,
    colour AS rate_colour,
    percentile,
    direction,
    share,
    comparison_colour,
    'https://finance.example/pin/' || BoroughBlockLot AS finance_url,
    'https://zoning.example/lot/' || BoroughBlockLot[1] || '/' || BoroughBlockLot[2:6] || '/' || BoroughBlockLot[7:]
        AS zoning_url
FROM (SELECT *, (round(abs(EffectiveTaxRate) * 1e8)::BIGINT + 5000) // 10000 AS basis_points FROM {{coloured_bills}})
    AS bill
JOIN {{stored_percentiles}} USING (property_key)
