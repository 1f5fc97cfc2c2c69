SELECT year, period, row_number() OVER (ORDER BY year, period DESC)::INTEGER AS position, count(*) AS row_count
FROM assessments
GROUP BY year, period
