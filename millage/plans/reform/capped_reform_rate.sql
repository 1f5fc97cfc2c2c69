-- Revenue is worked out at every rate where it bends, and the target is met on the line between two of them.
WITH payers AS (
    SELECT property_key, TaxBill, TaxBill::DOUBLE AS bill, CurrentMarketTotalValue AS value
    FROM {{valued_bills}}
    WHERE TaxBill > 0
),
surpluses AS (
    SELECT rate, fsum(least(greatest(rate * value, 0.8 * bill), 1.2 * bill) - bill) / fsum(bill) AS surplus
    FROM (SELECT DISTINCT unnest([0.8, 1.2]) * bill / value AS rate FROM payers), payers
    GROUP BY rate
),
bracket AS (
    SELECT
        max(struct_pack(rate, surplus)) FILTER (surplus < -1e-14) AS below,
        min(struct_pack(rate, surplus)) FILTER (surplus >= -1e-14) AS above
    FROM surpluses
)
SELECT
    property_key,
    TaxBill,
    below.rate - below.surplus * (above.rate - below.rate) / (above.surplus - below.surplus) AS solved_rate,
    least(greatest(solved_rate * value, 0.8 * bill), 1.2 * bill) AS new_bill
FROM payers, bracket
