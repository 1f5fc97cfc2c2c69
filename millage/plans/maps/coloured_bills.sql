WITH rated AS {{located_bills}}
SELECT * FROM {{rate_bands}}
