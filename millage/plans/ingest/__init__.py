"""Extract source data and load landed CSV files into tables."""
