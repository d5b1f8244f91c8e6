"""The format job and data quality checks on its input and output."""
