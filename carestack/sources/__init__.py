"""Readers of the landing tables: bundle rows, bucket listings, upload
markers and transformation run results."""
