"""Data quality checks and audits for every warehouse layer."""
