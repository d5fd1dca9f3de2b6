"""Structured Streaming versions of the ledger, audit and transfer jobs."""
