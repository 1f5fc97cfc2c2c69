SELECT
    file_name,
    dataset,
    landed_at,
    count(*) FILTER (line_no > 1) AS data_lines,
    sum(strlen(line) + 1)::BIGINT AS size_bytes,
    landed_at + INTERVAL 4838400 SECOND AS expires_at,
    expires_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS expired
FROM extract_lines
GROUP BY file_name, dataset, landed_at
