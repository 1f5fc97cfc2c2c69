SELECT
    'lots' AS dataset, count(*) AS source_rows, count(*) AS row_count, 14 AS column_count, row_count > 1e7 AS over_cap
FROM lots
UNION ALL
SELECT 'abatements', count(*), count(*) FILTER (taxyr = '2025') AS kept, 7, kept > 1e10 FROM abatements
UNION ALL
SELECT 'assessments', count(*), count(*) FILTER (year = '2026' AND period = '3') AS kept, 8, kept > 1e7 FROM assessments
UNION ALL
SELECT 'districts', count(*), count(*), 2, false FROM districts
