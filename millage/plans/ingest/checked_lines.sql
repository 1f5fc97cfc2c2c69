WITH lines AS {{split_lines}},
paired AS (
    SELECT data.*, head.line AS header, head.fields AS names
    FROM lines AS data
    LEFT JOIN (SELECT * FROM lines WHERE line_no = 1) AS head USING (file_name)
    WHERE data.line_no > 1
),
numeric_columns(dataset, kind, names) AS (
    VALUES
        ('lots', 'whole', ['council', 'cd', 'yearbuilt', 'unitsres', 'assesstot', 'exempttot', 'condono']),
        ('lots', 'whole', ['lotarea', 'bldgarea']),
        ('lots', 'real', ['latitude', 'longitude', 'numfloors']),
        ('assessments', 'whole', ['curmkttot', 'curtxbtot', 'curtxbextot', 'gross_sqft']),
        ('abatements', 'whole', ['case_id']),
        ('abatements', 'money', ['appliedabt']),
        ('districts', 'whole', ['assembly_district'])
),
bad_numbers AS (
    SELECT DISTINCT file_name, line_no, true AS has_bad_number
    FROM (SELECT file_name, line_no, dataset, unnest(names) AS name, unnest(fields) AS field FROM paired)
    JOIN (SELECT dataset, kind, unnest(names) AS name FROM numeric_columns) USING (dataset, name)
    WHERE field <> '' AND CASE kind
        WHEN 'whole' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'real' THEN field SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND isfinite(try_cast(field AS DOUBLE))
        ELSE field SIMILAR TO '-?[0-9]+(\.[0-9][0-9]?)?' AND try_cast(field AS DECIMAL(18, 2)) IS NOT NULL
    END IS NOT TRUE
)
SELECT
    file_name,
    line_no,
    dataset,
    fields,
    map_from_entries([(name, nullif(fields[list_position(names, name)], '')) FOR name IN list_distinct(names)])
        AS record,
    CASE
        WHEN line = '' THEN 'blank'
        WHEN line = header THEN 'header'
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'field_count'
        WHEN has_bad_number THEN 'number'
    END AS reason,
    CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN dataset IN ('lots', 'districts') THEN 'loaded'
        WHEN dataset = 'assessments' AND record['year'] = '2026' AND record['period'] = '3' THEN 'loaded'
        WHEN dataset = 'abatements' AND record['taxyr'] = '2025' THEN 'loaded'
        ELSE 'filtered'
    END AS outcome
FROM paired
LEFT JOIN bad_numbers USING (file_name, line_no)
