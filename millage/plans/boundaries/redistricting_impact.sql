WITH checked AS MATERIALIZED {{boundary_crossings}},
sound AS MATERIALIZED (
    SELECT assembly_district, the_geom
    FROM {{landed_boundaries}}
    JOIN checked ON district = assembly_district AND source = 'landed' AND other_district = district AND crossings = 0
),
new_places AS (WITH districts AS (FROM sound) FROM {{lot_districts}}),
flows AS (
    SELECT
        bill.AssemblyDistrict AS old_district,
        lot.AssemblyDistrict AS new_district,
        count(*) AS properties,
        sum(CurrentMarketTotalValue)::BIGINT AS market_value,
        sum(TaxBill)::DECIMAL(28, 2) AS tax_total
    FROM {{district_bills}} AS bill
    LEFT JOIN new_places AS lot ON bill.lot_key = lot.BoroughBlockLot
    GROUP BY ALL
)
SELECT
    *,
    properties / sum(properties) OVER (PARTITION BY old_district) AS share_of_old,
    properties / sum(properties) OVER (PARTITION BY new_district) AS share_of_new
FROM flows
