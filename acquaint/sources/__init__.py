"""Readers for source tables and storage for job outputs."""
