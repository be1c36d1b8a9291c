"""Structured Streaming jobs. Each stores its outputs and checkpoint under a single root directory."""
