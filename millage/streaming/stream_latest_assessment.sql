SELECT * EXCLUDE (source_rows)
FROM {{roll_deduplicate}}
QUALIFY row_number() OVER (PARTITION BY parid ORDER BY year DESC, period DESC) = 1
