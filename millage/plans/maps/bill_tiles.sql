SELECT
    *,
    floor(2 ** zoom * (Longitude + 180) / 360)::BIGINT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(Latitude))) / pi()) / 2)::BIGINT AS tile_y
FROM (SELECT *, unnest(range(13, 20))::INTEGER AS zoom FROM {{mapped_bills}})
