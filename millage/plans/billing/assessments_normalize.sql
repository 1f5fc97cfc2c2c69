SELECT
    regexp_replace(parid, '\.0+$', '') AS BoroughBlockLot,
    regexp_replace(condo_number, '\.0+$', '') AS CondoNumber,
    coalesce(CondoNumber, BoroughBlockLot) AS property_key,
    try_cast(regexp_extract(curtaxclass, '^[0-9]') AS BIGINT) AS TaxClass,
    condo_number IS NOT NULL AND bldg_class <> 'R0' AS IsCondoUnit,
    curmkttot AS CurrentMarketTotalValue,
    curtxbtot AS CurrentTaxableValue,
    curtxbextot AS CurrentExemptionValue
FROM assessments
WHERE year = '2026' AND period = '3'
