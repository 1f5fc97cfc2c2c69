-- Every billed roll row, once for each row that its parcel has in the lot file.
SELECT entry.*, lot.* EXCLUDE (BoroughBlockLot, CondoNumber), lot.BoroughBlockLot AS lot_key
FROM {{parcel_net_tax}} AS entry
LEFT JOIN {{lots_normalize}} AS lot ON entry.BoroughBlockLot = lot.BoroughBlockLot
