SELECT
    file_name,
    dataset,
    count(*) FILTER (outcome = 'loaded') AS loaded_rows,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines,
    count(*) FILTER (outcome = 'filtered') AS filtered_lines
FROM (SELECT DISTINCT file_name, dataset FROM extract_lines)
LEFT JOIN {{checked_lines}} USING (file_name, dataset)
GROUP BY ALL
