SELECT
    regexp_replace(bbl, '\.0+$', '') AS BoroughBlockLot,
    substr(BoroughBlockLot, 1, 1) AS borough_digit,
    substr(BoroughBlockLot, 2, 5) AS block,
    substr(BoroughBlockLot, 7) AS lot,
    address AS Address,
    zipcode AS ZipCode,
    borough AS Borough,
    ownername AS OwnerName,
    council AS CouncilDistrict,
    cd AS CommunityDistrict,
    latitude AS Latitude,
    longitude AS Longitude,
    CASE WHEN latitude + longitude IS NOT NULL THEN struct_pack(lon := longitude, lat := latitude) END AS point,
    yearbuilt AS YearBuilt,
    unitsres AS ResidentialUnits,
    borough_digit || condono AS CondoNumber
FROM lots
