"""A job-market warehouse on Spark: load postings, enrich their text and report on them."""

__version__ = "0.1.0"
