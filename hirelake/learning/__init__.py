"""Models trained on warehouse data and language service replies."""
