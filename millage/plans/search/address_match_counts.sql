SELECT
    query_id,
    query_text,
    CASE WHEN length(query_text) >= 3 THEN count(bbl) END AS candidates,
    CASE
        WHEN candidates = 0 THEN 'none'
        WHEN candidates = 1 THEN 'unique'
        WHEN candidates > 1 THEN 'ambiguous'
        ELSE 'too_short'
    END AS status
FROM {{tidy_queries}}
LEFT JOIN {{tidy_lots}} ON left(address, 3) = left(query_text, 3) AND starts_with(address, query_text)
GROUP BY query_id, query_text
