"""Data quality checks on the extracts and reports on the effects of cleaning."""
