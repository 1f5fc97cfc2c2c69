WITH blocks AS (
    SELECT left(BoroughBlockLot, 6) AS tax_block, avg(Latitude) AS block_latitude, avg(Longitude) AS block_longitude
    FROM (SELECT DISTINCT * FROM {{lots_normalize}})
    WHERE Latitude BETWEEN 40.40309 AND 41.20 AND Longitude BETWEEN -74.47253 AND -73.56091
    GROUP BY ALL
)
SELECT
    property_key,
    members,
    TaxClass,
    CurrentMarketTotalValue,
    TaxBill,
    if(has_lot, 'no_longitude', 'no_lot') AS reason,
    block_latitude,
    block_longitude
FROM {{all_properties}}
LEFT JOIN blocks USING (tax_block)
WHERE Longitude IS NULL
