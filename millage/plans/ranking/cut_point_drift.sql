SELECT
    fresh.TaxClass,
    count(*) AS properties,
    avg(abs(fresh.percentile - shipped.percentile)) AS mean_shift,
    max(abs(fresh.percentile - shipped.percentile)) AS max_shift,
    count(*) FILTER (fresh.percentile > shipped.percentile) AS moved_up,
    count(*) FILTER (fresh.percentile < shipped.percentile) AS moved_down,
    count(*) FILTER (fresh.direction <> shipped.direction) AS flipped
FROM {{rate_percentiles}} AS fresh
JOIN {{stored_percentiles}} AS shipped USING (property_key)
WHERE fresh.percentile IS NOT NULL AND shipped.percentile IS NOT NULL
GROUP BY ALL
