WITH roll AS (
    SELECT *, (curtaxclass, curmkttot, curtxbtot, curtxbextot) AS tracked FROM {{roll_deduplicate}} WHERE year = '2026'
)
SELECT
    parid,
    CASE
        WHEN earlier.year IS NULL THEN 'insert'
        WHEN later.year IS NULL THEN 'delete'
        WHEN earlier.tracked IS DISTINCT FROM later.tracked THEN 'update'
        ELSE 'keep'
    END AS action,
    later.curtaxclass,
    later.curmkttot,
    later.curtxbtot,
    later.curtxbextot,
    earlier.curmkttot AS old_curmkttot
FROM (FROM roll WHERE period = '1') AS earlier
FULL JOIN (FROM roll WHERE period = '3') AS later USING (parid)
