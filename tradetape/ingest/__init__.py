"""Ingest chat messages into the ledger: extraction, validation, loading and feed monitoring."""
