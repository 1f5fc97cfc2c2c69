WITH texts AS MATERIALIZED (
    SELECT *, list_bool_and([abs(v[1]) <= 360 AND abs(v[2]) <= 90 FOR v IN flatten(flatten(polygons))]) AS readable
    FROM {{boundary_polygons}}
),
rings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS ring_no
    FROM (
        SELECT boundary, unnest(polygon) AS ring, generate_subscripts(polygon, 1) = 1 AS is_outer
        FROM (SELECT boundary, unnest(polygons) AS polygon FROM texts WHERE readable)
    )
),
edges AS MATERIALIZED (
    SELECT
        boundary,
        if((sum((b[1] - a[1]) * (a[2] + b[2])) OVER (PARTITION BY ring_no) >= 0) = is_outer, 1, -1)
            * sign(b[1] - a[1]) AS side,
        radians(least(a, b)[1]) AS x1,
        radians(least(a, b)[2]) AS y1,
        radians(greatest(a, b)[1]) AS x2,
        (b[2] - a[2]) / (b[1] - a[1]) AS slope,
        min(least(a[2], b[2])) OVER (PARTITION BY boundary) AS south,
        max(greatest(a[2], b[2])) OVER (PARTITION BY boundary) AS north
    FROM (SELECT boundary, ring_no, is_outer, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
    WHERE a[1] <> b[1]
),
pairs AS (
    SELECT
        p,
        q,
        greatest(p.x1, q.x1) AS west,
        least(p.x2, q.x2) AS east,
        q.y1 + q.slope * (west - q.x1) - p.y1 - p.slope * (west - p.x1) AS apart,
        if(p.slope = q.slope, east, least(greatest(west + apart / (p.slope - q.slope), west), east)) AS crossing
    FROM edges AS p
    JOIN edges AS q ON p.x1 < q.x2 AND q.x1 < p.x2
    WHERE if(p.boundary <= q.boundary, p.south < q.north AND q.south < p.north, false)
),
-- Two boundaries share what lies under the lower of each two of their edges, counted with both their signs.
lower_edges AS (
    SELECT
        p.boundary AS boundary,
        q.boundary AS other,
        p.side * q.side AS side,
        span[2] - span[1] AS width,
        (span[1] + span[2]) / 2 AS middle,
        if(p.y1 + p.slope * (middle - p.x1) < q.y1 + q.slope * (middle - q.x1), p, q) AS edge
    FROM (SELECT p, q, unnest([[west, crossing], [crossing, east]]) AS span FROM pairs)
    UNION ALL
    SELECT boundary, NULL, side, x2 - x1, (x1 + x2) / 2, edges FROM edges
),
sums AS MATERIALIZED (
    SELECT
        boundary,
        other,
        pow(6371008.8, 2) * fsum(
            side * sin(edge.y1 + edge.slope * (middle - edge.x1))
                * if(edge.slope = 0, width, 2 * sin(edge.slope * width / 2) / edge.slope)
        ) AS area
    FROM lower_edges
    GROUP BY ALL
),
own AS (
    SELECT
        texts.*,
        if(readable, round(coalesce(once.area, 0)), NULL)::BIGINT AS area_m2,
        if(readable, round((coalesce(squared.area, 0) - coalesce(once.area, 0)) / 2), NULL)::BIGINT AS fault_m2
    FROM texts
    LEFT JOIN (FROM sums WHERE other IS NULL) AS once USING (boundary)
    LEFT JOIN (FROM sums WHERE other = boundary) AS squared USING (boundary)
)
SELECT
    source,
    assembly_district AS district,
    source AS other_source,
    assembly_district AS other_district,
    area_m2,
    area_m2 AS other_area_m2,
    fault_m2 AS overlap_m2
FROM own
UNION ALL
SELECT one.source, one.assembly_district, two.source, two.assembly_district, one.area_m2, two.area_m2, area::BIGINT
FROM sums
JOIN own AS one ON one.boundary = sums.boundary
JOIN own AS two ON two.boundary = sums.other
WHERE sums.boundary < sums.other AND round(area) > 0 AND one.fault_m2 = 0 AND two.fault_m2 = 0
