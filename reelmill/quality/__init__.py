"""Data quality audits for missing data, duplicates, drift and incorrect keys in the catalogue."""
