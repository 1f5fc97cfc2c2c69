WITH proposed AS (
    SELECT
        schedules.schedule_name,
        property_key,
        round(sum(
            (CurrentTaxableValue - CurrentExemptionValue) * coalesce(rates.tax_rate, member.tax_rate)
            - coalesce(SumOfAppliedAbatements, 0)
        ), 2) AS new_bill
    FROM {{property_members}} AS member
    JOIN (SELECT DISTINCT schedule_name FROM rate_schedules) AS schedules ON member.tax_rate IS NOT NULL
    LEFT JOIN rate_schedules AS rates ON rates.schedule_name = schedules.schedule_name AND tax_class = TaxClass
    GROUP BY ALL
)
SELECT
    schedule_name,
    TaxClass,
    count(*) AS properties,
    sum(TaxBill)::DECIMAL(28, 2) AS current_tax,
    sum(new_bill)::DECIMAL(28, 2) AS proposed_tax,
    count(*) FILTER (new_bill > TaxBill) AS paying_more,
    count(*) FILTER (new_bill < TaxBill) AS paying_less
FROM {{located_bills}}
JOIN proposed USING (property_key)
WHERE TaxBill IS NOT NULL
GROUP BY ALL
