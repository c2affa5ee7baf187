"""Text preparation for language-model training: extract, filter, deduplicate, mix and pack."""
