WITH header_fields AS (
    SELECT file_name, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS column_name
    FROM {{split_lines}}
    WHERE line_no = 1
),
data_fields AS (
    SELECT file_name, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS field
    FROM {{checked_lines}}
    WHERE reason IS NULL OR reason = 'number'
)
SELECT
    file_name,
    position,
    column_name,
    count(*) FILTER (field <> '') AS filled_values,
    count(*) FILTER (field SIMILAR TO '-?[0-9]{1,18}') AS whole_values,
    count(*) FILTER (field SIMILAR TO '-?[0-9]+(\.[0-9]+)?') AS numeric_values,
    CASE
        WHEN filled_values = 0 THEN 'string'
        WHEN whole_values = filled_values THEN 'bigint'
        WHEN numeric_values = filled_values THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM header_fields
LEFT JOIN data_fields USING (file_name, position)
GROUP BY file_name, position, column_name
