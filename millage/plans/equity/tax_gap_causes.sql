WITH sums AS (
    SELECT
        property_key,
        sum(CurrentMarketTotalValue)::BIGINT AS market_value,
        sum(net_tax)::DECIMAL(28, 4) AS tax,
        sum(CurrentTaxableValue) AS taxable,
        sum(CurrentExemptionValue) AS exempt,
        coalesce(sum(SumOfAppliedAbatements), 0) AS abated,
        [
            taxable / market_value,
            (taxable - exempt) / taxable,
            (tax + abated) / nullif(taxable - exempt, 0),
            abated / market_value
        ] AS factors
    FROM {{parcel_net_tax}}
    WHERE net_tax IS NOT NULL AND CurrentMarketTotalValue > 0 AND CurrentTaxableValue > 0
        AND CurrentExemptionValue BETWEEN 0 AND CurrentTaxableValue
    GROUP BY ROLLUP (property_key)
),
-- turn[n] says when the n-th factor switches from the citywide value to the property's own.
orders AS (
    SELECT [a, b, c, d] AS turn
    FROM range(4) AS w(a), range(4) AS x(b), range(4) AS y(c), range(4) AS z(d)
    WHERE list_unique(turn) = 4
),
switches AS (
    SELECT *, [coalesce(factors[n], city[n]) FOR n IN [1, 2, 3, 4]] AS own
    FROM sums, orders, (SELECT [coalesce(factor, 0) FOR factor IN factors] AS city FROM sums WHERE property_key IS NULL)
    WHERE property_key IS NOT NULL
),
changes AS (
    SELECT
        *,
        [
            market_value * list_product([
                CASE WHEN n = f THEN own[n] - city[n] WHEN turn[n] < turn[f] THEN own[n] ELSE city[n] END
                FOR n IN [1, 2, 3]
            ])
            FOR f IN [1, 2, 3]
        ] AS change
    FROM switches
)
SELECT
    property_key,
    market_value,
    tax AS net_tax,
    avg(market_value * (own[1] * own[2] * own[3] - own[4] - city[1] * city[2] * city[3] + city[4])) AS gap,
    avg(change[1]) AS assessment_effect,
    avg(change[2]) AS exemption_effect,
    avg(change[3]) AS class_rate_effect,
    avg(market_value * (city[4] - own[4])) AS abatement_effect
FROM changes
GROUP BY ALL
