"""Sentiment analysis, key phrase extraction and entity recognition for job postings."""
