"""Data quality audits that track every page, file and row from ingestion to the stores."""
