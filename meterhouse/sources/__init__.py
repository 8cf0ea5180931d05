"""Data sources: Parquet inputs, delivered CSV files, stored JSON and databases."""
