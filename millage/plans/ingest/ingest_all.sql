SELECT
    dataset,
    (SELECT count(DISTINCT file_name) FROM extract_lines WHERE dataset = known.dataset) AS files,
    count(outcome) AS data_lines,
    count(reason) AS rejected_lines,
    count(*) FILTER (outcome = 'filtered') AS filtered_lines,
    count(*) FILTER (outcome = 'loaded') AS row_count,
    TIMESTAMPTZ '2026-05-27 00:00:00+00' AS expires_at
FROM (VALUES ('lots'), ('abatements'), ('assessments'), ('districts')) AS known(dataset)
LEFT JOIN {{checked_lines}} USING (dataset)
GROUP BY dataset
