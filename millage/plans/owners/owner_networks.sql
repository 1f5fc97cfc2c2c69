WITH RECURSIVE claims AS {{owner_claims}},
links AS (
    SELECT DISTINCT a.owner_name AS source, b.owner_name AS target FROM claims AS a JOIN claims AS b USING (parcel)
),
reached(owner_name, origin) AS (
    SELECT owner_name, owner_name FROM claims
    UNION
    SELECT target, origin FROM reached JOIN links ON source = owner_name WHERE origin < target
),
members AS (SELECT owner_name, min(origin) AS network_id FROM reached GROUP BY ALL),
networks AS (
    SELECT network_id, count(DISTINCT owner_name) AS network_names, count(DISTINCT parcel) AS network_parcels
    FROM members
    JOIN claims USING (owner_name)
    GROUP BY ALL
)
SELECT * FROM members JOIN networks USING (network_id)
