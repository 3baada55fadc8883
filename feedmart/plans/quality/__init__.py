"""Data quality checks for the published models and audits of the raw table."""
