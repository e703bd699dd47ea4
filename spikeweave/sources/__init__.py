"""Inputs: the archive listing, decoded session documents and the stored tables."""
