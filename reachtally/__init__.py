"""Weekly outreach metrics on Spark: reports, ingestion, data quality checks and analyses."""
