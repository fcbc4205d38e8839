"""Batch jobs that take paths and settings and write their results to storage."""
