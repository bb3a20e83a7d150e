"""Data quality checks for source tables, the application log and landed files."""
