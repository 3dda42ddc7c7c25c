"""Data sources: input tables and JSON payloads from log stores, metric stores and alert senders."""
