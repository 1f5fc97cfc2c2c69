SELECT
    make_timestamp(epoch_us(opened_at))::DATE AS view_date,
    AssemblyDistrict,
    count(DISTINCT link_id) AS views,
    count(DISTINCT property_key) AS properties,
    count(DISTINCT visitor_id) AS visitors
FROM permalinks
JOIN {{permalinks_decode}} USING (link_id)
JOIN {{bills_by_key}} USING (bbl)
JOIN {{district_bills}} USING (property_key)
GROUP BY ALL
