"""Idempotent end-to-end jobs that combine marts and reports and write the results."""
