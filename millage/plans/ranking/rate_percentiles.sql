WITH cut_points AS {{class_cut_points}}
SELECT * FROM {{rate_comparisons}}
