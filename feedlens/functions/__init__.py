"""Column-level helpers: JSON fields, times, sentiment, LSQL text."""
