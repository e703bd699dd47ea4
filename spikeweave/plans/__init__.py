"""Whole jobs: the incremental load, graph building and queries, and the analytics."""
