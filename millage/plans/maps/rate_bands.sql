-- Expects a table rated with a column EffectiveTaxRate, and adds its band and colour.
SELECT rated.*, coalesce(band, 0) AS band, coalesce(colour, '#000000') AS colour
FROM rated
ASOF LEFT JOIN {{legend}} ON EffectiveTaxRate <= bound
