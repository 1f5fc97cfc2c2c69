WITH texts AS MATERIALIZED (FROM {{boundary_polygons}}),
readable AS (SELECT boundary, flatten(polygons) AS rings FROM texts WHERE polygons IS NOT NULL),
edges AS MATERIALIZED (
    -- Whole numbers of 1e-12 degrees keep every sign exact.
    SELECT
        boundary,
        row_number() OVER (ORDER BY boundary) AS edge_no,
        (a[1] * 1e12)::HUGEINT AS x,
        (a[2] * 1e12)::HUGEINT AS y,
        (b[1] * 1e12)::HUGEINT - x AS dx,
        (b[2] * 1e12)::HUGEINT - y AS dy,
        least(a[1], b[1]) AS west,
        greatest(a[1], b[1]) AS east,
        least(a[2], b[2]) AS south,
        greatest(a[2], b[2]) AS north
    FROM (
        SELECT boundary, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (SELECT boundary, unnest(rings) AS ring FROM readable)
    )
),
banded AS (SELECT *, unnest(generate_series(floor(south * 100)::BIGINT, floor(north * 100)::BIGINT)) band FROM edges),
pairs AS (
    SELECT DISTINCT
        p.* EXCLUDE (band),
        q.edge_no AS other_edge_no,
        q.boundary AS other,
        p.dx * q.dy - p.dy * q.dx AS whole,
        (q.x - p.x) * q.dy - (q.y - p.y) * q.dx AS along_p,
        (q.x - p.x) * p.dy - (q.y - p.y) * p.dx AS along_q
    FROM banded AS p
    JOIN banded AS q ON p.band = q.band AND p.west <= q.east AND q.west <= p.east AND p.edge_no < q.edge_no
),
found AS (
    SELECT boundary, other, 1 AS crossings, [x + dx * (along_p / whole), y + dy * (along_p / whole)] AS spot
    FROM pairs
    WHERE along_p * sign(whole) BETWEEN 1 AND abs(whole) - 1 AND along_q * sign(whole) BETWEEN 1 AND abs(whole) - 1
    UNION ALL
    SELECT boundary, boundary, if(boundary IN (SELECT boundary FROM readable), 0, NULL), NULL FROM texts
)
SELECT
    one.source,
    one.assembly_district AS district,
    two.source AS other_source,
    two.assembly_district AS other_district,
    sum(crossings)::BIGINT AS crossings,
    first(spot[1] ORDER BY round(spot[1]), spot[2]) / 1e12 AS longitude,
    first(spot[2] ORDER BY round(spot[1]), spot[2]) / 1e12 AS latitude
FROM found
JOIN texts AS one ON one.boundary = found.boundary
JOIN texts AS two ON two.boundary = found.other
GROUP BY ALL
