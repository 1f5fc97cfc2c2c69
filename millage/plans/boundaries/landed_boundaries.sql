SELECT record['assembly_district']::BIGINT AS assembly_district, record['the_geom'] AS the_geom
FROM {{checked_lines}}
JOIN extract_lines USING (file_name, line_no, dataset)
WHERE dataset = 'districts' AND outcome = 'loaded' AND record['assembly_district'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY assembly_district ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
