"""Reports on account acquisition and retention."""
