SELECT
    response_id,
    hit_no,
    label,
    bbl,
    found IS TRUE AS found,
    TaxBill,
    EffectiveTaxRate,
    '#!lat=' || latitude::VARCHAR::DECIMAL(38, 5) || '&lng=' || longitude::VARCHAR::DECIMAL(38, 5) || '&zoom=17.00'
        || coalesce('&bbl=' || bbl, '') AS fragment
FROM {{geocoder_responses_flatten}}
LEFT JOIN {{bills_by_key}} USING (bbl)
