SELECT
    file_name,
    line_no,
    regexp_replace(record['bbl'], '\.0+$', '') AS bbl,
    record['latitude']::DOUBLE AS latitude,
    record['longitude']::DOUBLE AS longitude,
    record['borough'] AS borough,
    record['council']::BIGINT AS council,
    record['cd']::BIGINT AS cd,
    record['zipcode'] AS zipcode,
    record['address'] AS address,
    record['ownername'] AS ownername,
    record['yearbuilt']::BIGINT AS yearbuilt,
    record['unitsres']::BIGINT AS unitsres,
    record['assesstot']::BIGINT AS assesstot,
    record['exempttot']::BIGINT AS exempttot,
    record['condono']::BIGINT AS condono
FROM {{checked_lines}}
WHERE dataset = 'lots' AND outcome = 'loaded'
