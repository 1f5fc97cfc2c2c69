WITH pools AS (
    SELECT scope, CurrentMarketTotalValue AS each_value, count(*) AS bills, sum(TaxBill) AS tax
    FROM (SELECT *, unnest(['all', TaxClass::VARCHAR]) AS scope FROM {{valued_bills}} WHERE TaxBill >= 0)
    WHERE scope IS NOT NULL
    GROUP BY ALL
),
curve AS (
    SELECT
        *,
        sum(each_value * bills) OVER so_far / sum(each_value * bills) OVER whole AS x,
        sum(tax) OVER so_far / sum(tax) OVER whole AS y
    FROM pools
    WINDOW whole AS (PARTITION BY scope), so_far AS (PARTITION BY scope ORDER BY each_value)
),
strips AS (
    SELECT *, (x - lag(x, 1, 0) OVER along) * (y + lag(y, 1, 0) OVER along) / 2 AS area
    FROM curve
    WINDOW along AS (PARTITION BY scope ORDER BY each_value)
)
SELECT scope, sum(bills)::BIGINT AS properties, sum(area) AS curve_area, round(1 - 2 * sum(area), 6) AS suits_index
FROM strips
GROUP BY scope
HAVING sum(tax) > 0
