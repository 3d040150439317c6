"""Column expressions used inside panel jobs; all are built-in Spark expressions."""
