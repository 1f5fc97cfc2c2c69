-- Seen from the earth's centre on a plane that touches the city, great circles are straight lines.
-- This holds for the boundaries of one city; the job itself takes any.
WITH flat AS MATERIALIZED {{lot_districts}},
rings AS (
    SELECT assembly_district, polygon_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
    FROM {{district_polygons}}
),
centre AS (SELECT radians(avg(ring[1][1])) AS lon0, radians(avg(ring[1][2])) AS lat0 FROM rings),
projected AS MATERIALIZED (
    SELECT
        spot,
        radians(spot[1]) - lon0 AS lon,
        radians(spot[2]) AS lat,
        sin(lat0) * sin(lat) + cos(lat0) * cos(lat) * cos(lon) AS depth,
        6371008.8 * cos(lat) * sin(lon) / depth AS x,
        6371008.8 * (cos(lat0) * sin(lat) - sin(lat0) * cos(lat) * cos(lon)) / depth AS y
    FROM (SELECT unnest(ring) AS spot FROM rings UNION SELECT [Longitude, Latitude] FROM flat), centre
    WHERE abs(spot[2]) <= 90 AND depth > 0
),
edges AS MATERIALIZED (
    SELECT
        assembly_district, polygon_no, ring_no, p.x AS x1, p.y AS y1, q.x - p.x AS dx, q.y - p.y AS dy, q.y AS y2,
        least(p.y, q.y) - 0.001 AS south, greatest(p.y, q.y) + 0.001 AS north
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
    JOIN projected AS p ON p.spot = a
    JOIN projected AS q ON q.spot = b
    WHERE a <> b
),
sides AS (
    SELECT *, least(greatest(((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy), 0), 1) AS along
    FROM (SELECT spot, x, y FROM projected SEMI JOIN flat ON spot = [Longitude, Latitude])
    JOIN edges ON y >= south AND y <= north
),
verdicts AS (
    SELECT
        spot, assembly_district, polygon_no, ring_no,
        count_if((y1 > y) <> (y2 > y) AND (dx * (y - y1) > dy * (x - x1)) = (dy > 0)) % 2 = 1 AS is_inside,
        bool_or((x1 + along * dx - x) ** 2 + (y1 + along * dy - y) ** 2 <= 1e-6) AS is_on
    FROM sides
    GROUP BY ALL
),
inside AS (
    SELECT spot, assembly_district
    FROM verdicts
    GROUP BY spot, assembly_district, polygon_no
    HAVING min(ring_no) = 1 AND bool_and(NOT is_on AND is_inside = (ring_no = 1))
),
placed AS (
    SELECT BoroughBlockLot, Latitude, Longitude, min(assembly_district) AS on_globe, AssemblyDistrict AS planar_district
    FROM flat
    LEFT JOIN inside ON spot = [Longitude, Latitude]
    GROUP BY ALL
)
SELECT * RENAME (on_globe AS AssemblyDistrict), on_globe IS DISTINCT FROM planar_district AS differs FROM placed
