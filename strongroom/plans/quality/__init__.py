"""Data quality checks and audits, run as jobs because Parquet does not enforce constraints."""
