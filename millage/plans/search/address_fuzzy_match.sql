WITH unmatched AS (SELECT * FROM {{address_match_counts}} WHERE status = 'none' AND length(query_text) >= 8),
pairs AS (
    -- DuckDB counts edits in bytes, so other characters first become the small letters that tidying freed.
    SELECT
        query_id,
        bbl,
        address,
        regexp_replace(query_text || address, '[[:ascii:]]', '', 'g') AS wide,
        'abcdefghijklmnopqrstuvwxyz' AS narrow,
        levenshtein(translate(query_text, wide, narrow), translate(address, wide, narrow))::INTEGER AS edits
    FROM unmatched
    JOIN {{tidy_lots}} ON length(address) BETWEEN length(query_text) - 2 AND length(query_text) + 2
),
best AS (
    SELECT * FROM pairs WHERE edits <= 2 QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY edits, bbl) = 1
)
SELECT query_id, bbl, address, edits FROM unmatched LEFT JOIN best USING (query_id)
