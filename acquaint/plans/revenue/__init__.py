"""Reports on revenue sources and payment activity."""
