"""Data quality checks for dropped rows, duplicate keys and mismatches between diary and GPS data."""
