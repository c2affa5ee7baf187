"""Column expressions for postings, using only built-in Spark functions."""
