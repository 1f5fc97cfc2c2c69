"""Models for missing-value imputation, tax rate analysis and anomaly detection on the assessment roll."""
