SELECT bill.*, lot.AssemblyDistrict
FROM {{located_bills}} AS bill
LEFT JOIN {{lot_districts}} AS lot
    ON bill.lot_key = lot.BoroughBlockLot AND bill.Latitude = lot.Latitude AND bill.Longitude = lot.Longitude
