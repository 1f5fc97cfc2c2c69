SELECT * FROM {{all_properties}} WHERE Longitude IS NOT NULL
