"""Read-only data quality audits that count issues in the raw tables."""
