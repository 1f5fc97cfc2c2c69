WITH extract_lines AS (SELECT * REPLACE (regexp_replace(line, '\r$', '') AS line) FROM main.extract_lines),
records AS (SELECT dataset, record FROM {{checked_lines}} WHERE reason IS NULL OR reason = 'number'),
names AS (SELECT DISTINCT dataset, unnest(fields) AS column_name FROM {{split_lines}} WHERE line_no = 1),
cells AS (
    SELECT dataset, column_name, record IS NOT NULL AS is_row, record[column_name] AS field
    FROM names
    LEFT JOIN records USING (dataset)
),
typed AS (
    SELECT
        *,
        CASE
            WHEN column_name IN ('bbl', 'parid', 'condo_number') THEN 'string'
            WHEN bool_or(regexp_matches(field, '^0[0-9]')) OVER own THEN 'string'
            WHEN bool_and(field SIMILAR TO '-?[0-9]{1,18}') OVER own THEN 'bigint'
            WHEN bool_and(field SIMILAR TO '-?[0-9]+(\.[0-9]+)?') OVER own THEN 'double'
            ELSE 'string'
        END AS column_type,
        if(column_type = 'string', field, NULL) AS text,
        if(column_type = 'string', NULL, try_cast(field AS DOUBLE)) AS number,
        if(column_type = 'bigint', try_cast(field AS BIGINT), NULL) AS whole
    FROM cells
    WINDOW own AS (PARTITION BY dataset, column_name)
)
SELECT
    dataset,
    column_name,
    column_type,
    count(*) FILTER (is_row) AS row_count,
    count(field) AS filled_values,
    count(DISTINCT (text, number, whole)) FILTER (field IS NOT NULL) AS distinct_values,
    min(number) AS least_number,
    max(number) AS greatest_number,
    min(text) AS least_text,
    max(text) AS greatest_text,
    sum(length(text))::BIGINT AS text_length
FROM typed
GROUP BY ALL
