SELECT * FROM assessments WHERE year = '2024' AND period = '3'
