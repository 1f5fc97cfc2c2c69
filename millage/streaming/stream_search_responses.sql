SELECT
    search.query_id,
    count(response_id) AS replies,
    min(epoch_us(received_at) - epoch_us(typed_at)) // 1000 AS wait_ms,
    CASE WHEN replies = 0 THEN 'unanswered' WHEN bool_or(shown) THEN 'shown' ELSE 'nothing_shown' END AS outcome
FROM address_queries AS search
LEFT JOIN geocoder_responses AS reply
    ON reply.query_id = search.query_id AND epoch_us(received_at) - epoch_us(typed_at) BETWEEN 0 AND 10000000
LEFT JOIN (SELECT DISTINCT response_id, true AS shown FROM {{geocoder_responses_flatten}}) USING (response_id)
WHERE length(regexp_replace(search.text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) >= 3
GROUP BY search.query_id
