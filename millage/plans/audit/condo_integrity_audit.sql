SELECT
    CondoNumber,
    count(DISTINCT BoroughBlockLot) AS parcels,
    count(DISTINCT BoroughBlockLot) FILTER (NOT IsCondoUnit) AS billing_lots,
    count(DISTINCT BoroughBlockLot) FILTER (longitude IS NOT NULL) AS located_parcels,
    count(DISTINCT TaxClass) AS tax_classes,
    count(DISTINCT BoroughBlockLot) FILTER (
        bbl IS NOT NULL AND left(bbl, 1) || printf('%05d', condono) IS DISTINCT FROM CondoNumber
    ) AS number_mismatches,
    (billing_lots, located_parcels, tax_classes, number_mismatches) = (1, 1, 1, 0) AS is_sound
FROM {{assessments_normalize}}
LEFT JOIN lots ON regexp_replace(bbl, '\.0+$', '') = BoroughBlockLot
WHERE CondoNumber IS NOT NULL
GROUP BY CondoNumber
