"""Load lake rows into the staging tables and track each load's progress with watermarks."""
