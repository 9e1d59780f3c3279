"""Data quality checks and profiling for the lake and the warehouse."""
