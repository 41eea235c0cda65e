"""Skew-resistant ``DataFrame`` transformations."""
