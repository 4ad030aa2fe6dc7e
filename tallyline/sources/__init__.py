"""Data sources and sinks: source tables, provider pages and the run store."""
