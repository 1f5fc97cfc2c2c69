WITH members AS {{property_members}},
credits AS {{abatement_totals}},
parts AS (
    SELECT 'source' AS part, COLUMNS('^Current') FROM {{assessments_normalize}}
    UNION ALL BY NAME
    SELECT 'source' AS part, SumOfAppliedAbatements FROM credits
    UNION ALL BY NAME
    SELECT 'unmatched' AS part, SumOfAppliedAbatements FROM credits ANTI JOIN members USING (BoroughBlockLot)
    UNION ALL BY NAME
    SELECT 'members' AS part, COLUMNS('^Current|^SumOf') FROM members
    UNION ALL BY NAME
    SELECT if(Longitude IS NULL, 'unlocated', 'billed') AS part, COLUMNS('^Current|^SumOf') FROM {{all_properties}}
    UNION ALL BY NAME
    SELECT 'nothing' AS part
),
amounts AS (
    SELECT
        part,
        unnest(['market', 'taxable', 'exempt', 'abatements']) AS measure,
        coalesce(
            unnest([CurrentMarketTotalValue, CurrentTaxableValue, CurrentExemptionValue, SumOfAppliedAbatements]), 0
        ) AS amount
    FROM parts
)
SELECT
    measure,
    sum(if(part = 'source', amount, 0))::DECIMAL(28, 2) AS source_total,
    sum(if(part = 'unmatched', amount, 0))::DECIMAL(28, 2) AS unmatched,
    (sum(if(part = 'members', amount, 0)) - source_total + unmatched)::DECIMAL(28, 2) AS multiplied,
    sum(if(part = 'unlocated', amount, 0))::DECIMAL(28, 2) AS unlocated,
    sum(if(part = 'billed', amount, 0))::DECIMAL(28, 2) AS billed_total
FROM amounts
GROUP BY measure
