WITH entries AS (
    SELECT *, sum(net_tax) OVER (PARTITION BY CondoNumber)::DECIMAL(28, 4) AS building_tax FROM {{parcel_net_tax}}
),
units AS (
    SELECT CondoNumber, BoroughBlockLot AS unit_bbl, sum(net_tax)::DECIMAL(28, 4) AS unit_tax, building_tax
    FROM entries
    WHERE IsCondoUnit
    GROUP BY ALL
)
SELECT
    units.*,
    unit_tax::DOUBLE / nullif(building_tax, 0) AS tax_share,
    bill.property_key IS NOT NULL AS on_map,
    bill.BoroughBlockLot AS building_bbl,
    bill.Address
FROM units
LEFT JOIN {{located_bills}} AS bill USING (CondoNumber)
