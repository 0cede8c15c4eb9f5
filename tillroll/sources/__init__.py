"""Table I/O: schemas, Parquet and CSV readers and writers, and versioned tables."""
