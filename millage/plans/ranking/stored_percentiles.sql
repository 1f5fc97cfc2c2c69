WITH cut_points AS (SELECT tax_class AS TaxClass, position, cut_point FROM {{stored_cut_points_load}})
SELECT * FROM {{rate_comparisons}}
