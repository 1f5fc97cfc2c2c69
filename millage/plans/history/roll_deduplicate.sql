SELECT
    parid, year, period, curtaxclass, curmkttot, curtxbtot, curtxbextot, extracted_at,
    count(*) OVER entry AS source_rows
FROM (SELECT * REPLACE (regexp_replace(parid, '\.0+$', '') AS parid) FROM assessments)
WINDOW entry AS (PARTITION BY parid, year, period)
QUALIFY row_number() OVER (
    entry
    ORDER BY extracted_at DESC NULLS LAST, curmkttot DESC NULLS LAST, curtxbtot DESC NULLS LAST,
        curtxbextot DESC NULLS LAST, curtaxclass DESC NULLS LAST
) = 1
