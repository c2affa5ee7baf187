"""End-to-end pipelines that take a stored warehouse from one version to the next."""
