WITH keystrokes AS (
    SELECT
        *,
        length(regexp_replace(text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) >= 3 AS sent,
        epoch_us(typed_at) - epoch_us(lag(typed_at) OVER (PARTITION BY visitor_id ORDER BY typed_at)) AS pause
    FROM address_queries
    WHERE visitor_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY visitor_id ORDER BY typed_at) AS session_no
    FROM keystrokes
)
SELECT
    visitor_id,
    min(typed_at) AS started_at,
    max(typed_at) AS ended_at,
    count(*) AS queries,
    count(*) FILTER (sent) AS sent_queries,
    last(text ORDER BY typed_at, query_id) AS last_text
FROM numbered
GROUP BY visitor_id, session_no
