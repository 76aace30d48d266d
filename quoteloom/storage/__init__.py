"""Storage layer: versioned Parquet tables and scratch space for running jobs."""
