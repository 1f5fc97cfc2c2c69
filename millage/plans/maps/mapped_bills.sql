SELECT *
FROM {{coloured_bills}}
WHERE Latitude BETWEEN 40.40309 AND 41.20 AND Longitude BETWEEN -74.47253 AND -73.56091
