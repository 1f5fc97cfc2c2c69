-- Age is regressed out of both rate and value, and the slope between what remains is the value's.
WITH samples AS (
    SELECT TaxClass, ln(EffectiveTaxRate) AS rate, ln(CurrentMarketTotalValue) AS value, 2026 - YearBuilt AS age
    FROM {{valued_bills}}
    WHERE TaxClass IN (1, 2) AND EffectiveTaxRate > 0 AND YearBuilt BETWEEN 1800 AND 2026
),
remainders AS (
    SELECT
        *,
        rate - age * regr_slope(rate, age) OVER class AS rate_left,
        value - age * regr_slope(value, age) OVER class AS value_left
    FROM samples
    WINDOW class AS (PARTITION BY TaxClass)
),
value_slopes AS (
    SELECT TaxClass, regr_slope(rate_left, value_left) AS value_slope
    FROM remainders
    WHERE isfinite(value_left)
    GROUP BY TaxClass
    HAVING min(rate) < max(rate) AND min(value) < max(value) AND var_pop(value_left) > 1e-10 * var_pop(value)
)
SELECT
    TaxClass,
    count(*) AS properties,
    regr_intercept(rest, age) AS intercept,
    value_slope,
    regr_slope(rest, age) AS age_slope,
    1 - (var_pop(rest) - age_slope ** 2 * var_pop(age)) / var_pop(rate) AS r_squared
FROM (SELECT *, rate - value_slope * value AS rest FROM samples LEFT JOIN value_slopes USING (TaxClass))
GROUP BY TaxClass, value_slope
