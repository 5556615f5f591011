"""Star schema models, persistence, data tests and joins."""
