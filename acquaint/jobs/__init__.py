"""Batch jobs that persist their results. Interrupting a job never corrupts earlier output."""
