"""Enrich movies with their encyclopedia URL and abstract, using fetched pages or the abstract dump."""
