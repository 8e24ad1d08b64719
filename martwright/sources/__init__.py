"""Data sources and sinks: source layouts, readers and the store of published tables."""
