WITH entries AS (
    SELECT
        tax_class,
        generate_subscripts(cut_points, 1)::INTEGER - 1 AS position,
        try_cast(regexp_extract(
            unnest(cut_points), '^[\s\v\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1
        ) AS DOUBLE) AS cut_point
    FROM stored_cut_points
)
SELECT
    *,
    cut_point IS NOT NULL AND NOT EXISTS (
        FROM entries WHERE tax_class = entry.tax_class AND position < entry.position AND cut_point > entry.cut_point
    ) AS in_order
FROM entries AS entry
