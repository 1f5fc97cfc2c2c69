SELECT
    property_key,
    Latitude,
    Longitude,
    EffectiveTaxRate,
    band,
    colour,
    if(BoroughBlockLot = '2000010001', 10, 5)::DOUBLE AS radius,
    if(BoroughBlockLot = '2000010001', 0.8, 0.3)::DOUBLE AS fill_opacity,
    2 AS stroke_weight,
    1::DOUBLE AS stroke_opacity
FROM {{mapped_bills}}
