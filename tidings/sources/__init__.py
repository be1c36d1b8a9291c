"""Data sources and sinks: tables, topics, feeds and shared storage."""
