-- The loaded records take the place of the source tables of the same names.
WITH loaded AS (SELECT dataset, record AS r FROM {{checked_lines}} WHERE outcome = 'loaded'),
lots AS {{lots_csv_ingest}},
abatements AS {{abatements_csv_ingest}},
assessments AS (
    SELECT
        r['parid'] AS parid,
        r['condo_number'] AS condo_number,
        r['curtaxclass'] AS curtaxclass,
        r['curmkttot']::BIGINT AS curmkttot,
        r['curtxbtot']::BIGINT AS curtxbtot,
        r['curtxbextot']::BIGINT AS curtxbextot,
        r['bldg_class'] AS bldg_class,
        r['year'] AS year,
        r['period'] AS period
    FROM loaded
    WHERE dataset = 'assessments'
),
districts AS (
    SELECT r['assembly_district']::BIGINT AS assembly_district, r['the_geom'] AS the_geom
    FROM loaded
    WHERE dataset = 'districts'
)
SELECT
    TaxClass,
    count(*) AS properties,
    count(CondoNumber) AS condominiums,
    count(AssemblyDistrict) AS in_district,
    sum(CurrentMarketTotalValue)::BIGINT AS market_value,
    sum(TaxBill)::DECIMAL(28, 2) AS tax_total,
    quantile_disc(EffectiveTaxRate, 0.5) FILTER (EffectiveTaxRate > 0 AND TaxClass IS NOT NULL) AS median_rate
FROM {{estimated_tax_bills}}
GROUP BY TaxClass
