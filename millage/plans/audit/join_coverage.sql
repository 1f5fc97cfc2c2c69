WITH on_roll AS (SELECT BoroughBlockLot AS parcel FROM {{assessments_normalize}}),
on_lots AS (SELECT BoroughBlockLot FROM {{lots_normalize}}),
credited AS (SELECT BoroughBlockLot FROM {{abatement_totals}} WHERE BoroughBlockLot IS NOT NULL)
SELECT
    left(parcel, 1) AS borough_digit,
    parcel IN (FROM on_roll) AS in_roll,
    parcel IN (FROM on_lots) AS in_lots,
    parcel IN (FROM credited) AS in_abatements,
    count(*) AS parcels,
    min(parcel) AS example_key
FROM (FROM on_roll UNION FROM on_lots UNION FROM credited)
GROUP BY ALL
