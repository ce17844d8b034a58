"""Data-quality checks, profiling and row-level validation."""
