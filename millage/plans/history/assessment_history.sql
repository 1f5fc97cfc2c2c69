WITH calendar AS (
    SELECT *, row_number() OVER in_time AS step, lead(name) OVER in_time AS next_name
    FROM (SELECT DISTINCT year, period, year || '-' || period AS name FROM assessments)
    WINDOW in_time AS (ORDER BY year, period)
),
entries AS (
    SELECT
        *,
        step - row_number() OVER (PARTITION BY parid, curtaxclass, curmkttot, curtxbtot, curtxbextot ORDER BY step)
            AS run
    FROM {{roll_deduplicate}}
    JOIN calendar USING (year, period)
)
SELECT
    parid,
    row_number() OVER (PARTITION BY parid ORDER BY min(step))::INTEGER AS version_no,
    curtaxclass,
    curmkttot,
    curtxbtot,
    curtxbextot,
    first(name ORDER BY step) AS valid_from,
    last(next_name ORDER BY step) AS valid_to
FROM entries
GROUP BY parid, curtaxclass, curmkttot, curtxbtot, curtxbextot, run
