WITH bills AS {{mapped_bills}}
SELECT
    TaxClass,
    legend.band,
    legend.colour,
    count(*) FILTER (bills.band = legend.band) AS properties,
    coalesce(sum(CurrentMarketTotalValue) FILTER (bills.band = legend.band), 0)::BIGINT AS market_value,
    coalesce(sum(TaxBill) FILTER (bills.band = legend.band), 0)::DECIMAL(28, 2) AS tax_total,
    properties / count(*) AS class_share
FROM bills, {{legend}} AS legend
GROUP BY TaxClass, legend.band, legend.colour
