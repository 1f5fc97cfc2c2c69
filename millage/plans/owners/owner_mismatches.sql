WITH claims AS {{owner_claims}}
SELECT parcel AS BoroughBlockLot, roll.owner_name AS roll_owner, lot.owner_name AS lot_owner
FROM claims AS roll
JOIN claims AS lot USING (parcel)
WHERE roll.source = 'roll' AND lot.source = 'lots' AND roll_owner <> lot_owner
