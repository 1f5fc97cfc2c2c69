WITH credits AS (
    SELECT regexp_replace(parid, '\.0+$', '') AS parcel, taxyr, sum(appliedabt) AS abated
    FROM abatements
    WHERE period = '2Q'
    GROUP BY ALL
),
entries AS (
    SELECT
        *,
        regexp_replace(parid, '\.0+$', '') AS parcel,
        year::INTEGER AS tax_year,
        printf('%04d', tax_year - 1) AS taxyr,
        MAP {'1': 0.2031, '2': 0.1227, '3': 0.1276, '4': 0.1065}[left(curtaxclass, 1)] AS rate
    FROM assessments
    WHERE year SIMILAR TO '[0-9]{4}' AND period = '3'
),
bills AS (
    SELECT
        coalesce(regexp_replace(condo_number, '\.0+$', ''), parcel) AS property_key,
        tax_year,
        sum(curmkttot)::BIGINT AS value,
        sum((curtxbtot - curtxbextot) * rate - coalesce(abated, 0)) AS net_tax
    FROM entries
    LEFT JOIN credits USING (parcel, taxyr)
    LEFT JOIN lots ON regexp_replace(bbl, '\.0+$', '') = parcel
    GROUP BY ALL
    HAVING count(longitude) > 0
)
SELECT
    bill.property_key,
    bill.tax_year,
    bill.value AS CurrentMarketTotalValue,
    round(bill.net_tax, 2)::DECIMAL(18, 2) AS TaxBill,
    round(((bill.net_tax * 1000000000)::HUGEINT // nullif(bill.value, 0)) / 10) / 1e8 + 0 AS EffectiveTaxRate,
    round(earlier.net_tax, 2)::DECIMAL(18, 2) AS previous_bill,
    (TaxBill - previous_bill)::DECIMAL(18, 2) AS bill_change,
    CASE WHEN previous_bill > 0 THEN bill_change::DOUBLE / previous_bill END AS change_share
FROM bills AS bill
LEFT JOIN bills AS earlier ON earlier.property_key = bill.property_key AND earlier.tax_year = bill.tax_year - 1
