WITH counts AS (
    SELECT
        'assessments' AS table_name,
        count(*) AS checked_rows,
        count(*) FILTER ((parid SIMILAR TO '[1-5][0-9]{9}(\.0+)?') IS NOT TRUE) AS bad_key,
        count(*) FILTER ((left(curtaxclass, 1) IN ('1', '2', '3', '4')) IS NOT TRUE) AS unknown_class,
        count(*) FILTER (curmkttot IS NULL OR curtxbtot IS NULL OR curtxbextot IS NULL) AS missing_value,
        count(*) FILTER (curmkttot < 0 OR curtxbtot < 0 OR curtxbextot < 0) AS negative_value,
        count(*) FILTER (curtxbextot > curtxbtot) AS exempt_above_taxable
    FROM assessments
    UNION ALL BY NAME
    SELECT
        'lots' AS table_name,
        count(*) AS checked_rows,
        count(*) FILTER ((bbl SIMILAR TO '[1-5][0-9]{9}(\.0+)?') IS NOT TRUE) AS bad_key,
        count(*) FILTER (latitude + longitude IS NULL) AS no_point,
        count(latitude + longitude) FILTER (
            latitude NOT BETWEEN 40.40309 AND 41.20 OR longitude NOT BETWEEN -74.47253 AND -73.56091
        ) AS outside_city
    FROM lots
    UNION ALL BY NAME
    SELECT
        'abatements' AS table_name,
        count(*) AS checked_rows,
        count(*) FILTER ((parid SIMILAR TO '[1-5][0-9]{9}(\.0+)?') IS NOT TRUE) AS bad_key,
        count(*) FILTER ((period SIMILAR TO '[1-4]Q') IS NOT TRUE) AS bad_period,
        count(*) FILTER (appliedabt IS NULL) AS missing_value
    FROM abatements
)
SELECT table_name, rule, checked_rows, failed_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME rule VALUE failed_rows)
