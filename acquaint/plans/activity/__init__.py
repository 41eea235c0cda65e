"""Reports on service usage, based on the event log."""
