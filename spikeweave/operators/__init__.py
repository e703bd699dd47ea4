"""Ingest transforms, the load guard, surrogate ids, integrity and validation checks."""
