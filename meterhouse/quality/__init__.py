"""Data quality: input file validation, loader audits, data tests and profiling."""
