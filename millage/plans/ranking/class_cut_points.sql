SELECT TaxClass, position::INTEGER AS position, rates[greatest(1, (position * len(rates) + 99) // 100)] AS cut_point
FROM (
    SELECT TaxClass, list_sort(list(EffectiveTaxRate)) AS rates, unnest(range(101)) AS position
    FROM {{located_bills}}
    WHERE TaxClass IS NOT NULL AND EffectiveTaxRate > 0
    GROUP BY TaxClass
)
