WITH as_json AS (
    SELECT
        assembly_district,
        the_geom ILIKE '%MULTI%' AS is_multi,
        translate(
            regexp_replace(regexp_extract(the_geom, '(?s)\(.*'), '([^\s(),]+)\s+([^\s(),]+)', '[\1,\2]', 'g'),
            '()', '[]'
        ) AS nested
    FROM districts
),
polygons AS (
    SELECT assembly_district, generate_subscripts(parts, 1)::INTEGER AS polygon_no, unnest(parts) AS rings
    FROM (SELECT *, if(is_multi, nested, '[' || nested || ']')::DOUBLE[][][][] AS parts FROM as_json)
)
SELECT
    *,
    len(rings)::INTEGER - 1 AS holes,
    len(flatten(rings))::INTEGER AS vertices,
    list_min([vertex[1] FOR vertex IN rings[1]]) AS west,
    list_max([vertex[1] FOR vertex IN rings[1]]) AS east,
    list_min([vertex[2] FOR vertex IN rings[1]]) AS south,
    list_max([vertex[2] FOR vertex IN rings[1]]) AS north
FROM polygons
