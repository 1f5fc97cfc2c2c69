SELECT property_key, tile_x, tile_y, Longitude, Latitude, Address, TaxBill, EffectiveTaxRate, colour, radius
FROM {{bill_tiles}}
JOIN (SELECT property_key, radius FROM {{map_layer}}) USING (property_key)
WHERE zoom = 13
