SELECT DISTINCT
    regexp_replace(bbl, '\.0+$', '') AS bbl,
    upper(trim(regexp_replace(address, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) AS address,
    latitude,
    longitude
FROM lots
