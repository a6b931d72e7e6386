"""Music chart ingestion, data quality audits and reporting."""
