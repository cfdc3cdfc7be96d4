"""Data quality audits of what ingestion and consolidation drop, duplicate or fill with defaults."""
