"""Lake ingestion, quarantine of invalid input, and folder audits."""
