"""Key profiling queries for tables from all three domains."""
