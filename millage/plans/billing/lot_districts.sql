WITH points AS (SELECT DISTINCT BoroughBlockLot, Latitude, Longitude FROM {{lots_normalize}}),
polygons AS (SELECT assembly_district, row_number() OVER () AS polygon_no, rings FROM {{district_polygons}}),
rings AS (SELECT assembly_district, polygon_no, unnest(rings) AS ring FROM polygons),
edges AS (
    SELECT assembly_district, polygon_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT assembly_district, polygon_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
),
sides AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM (SELECT DISTINCT Longitude AS x, Latitude AS y FROM points)
    JOIN edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
),
inside AS (
    SELECT x AS Longitude, y AS Latitude, assembly_district
    FROM sides
    GROUP BY x, y, assembly_district, polygon_no
    HAVING count_if((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1
        AND NOT bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT BoroughBlockLot, Latitude, Longitude, min(assembly_district) AS AssemblyDistrict
FROM points
LEFT JOIN inside USING (Latitude, Longitude)
GROUP BY ALL
