"""Declared schemas, typed readers and sinks for the bank's tables."""
