WITH bills AS (
    SELECT
        *,
        (sum(TaxBill) OVER () * 1000000000)::HUGEINT // sum(CurrentMarketTotalValue) OVER () AS billionths,
        round(billionths::DECIMAL(18, 0) * 0.000000001, 8)::DECIMAL(18, 8) AS rate,
        round(CurrentMarketTotalValue * rate, 2) AS flat_bill
    FROM {{district_bills}}
    WHERE TaxBill IS NOT NULL AND CurrentMarketTotalValue > 0
)
SELECT
    AssemblyDistrict,
    TaxClass,
    rate::DOUBLE AS flat_rate,
    count(*) AS properties,
    sum(TaxBill)::DECIMAL(28, 2) AS current_tax,
    sum(flat_bill)::DECIMAL(28, 2) AS flat_tax,
    count(*) FILTER (flat_bill < TaxBill) AS winners,
    count(*) FILTER (flat_bill > TaxBill) AS losers
FROM bills
GROUP BY ALL
