SELECT
    property_key,
    '#!lat=' || Latitude::VARCHAR::DECIMAL(38, 5) || '&lng=' || Longitude::VARCHAR::DECIMAL(38, 5) || '&zoom=17.00'
        || coalesce('&bbl=' || BoroughBlockLot, '') AS fragment
FROM {{located_bills}}
