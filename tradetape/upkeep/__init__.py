"""Ledger maintenance: audits, reconciliation, repairs, compaction and the wallet directory."""
