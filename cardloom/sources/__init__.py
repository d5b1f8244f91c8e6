"""Data sources: the paginated JSON API and the Parquet input tables."""
