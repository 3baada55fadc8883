"""The scheduled job that orchestrates ingestion, modelling and data quality checks."""
