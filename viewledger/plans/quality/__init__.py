"""Data quality reports: constraint violations and cross-table reconciliation."""
