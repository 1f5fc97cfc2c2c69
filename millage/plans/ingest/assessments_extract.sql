SELECT * EXCLUDE (year, period, gross_sqft, extracted_at) FROM assessments WHERE year = '2026' AND period = '3'
