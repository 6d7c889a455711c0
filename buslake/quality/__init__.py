"""Data quality audits of ingested data, quarantined records and each stage's backlog."""
