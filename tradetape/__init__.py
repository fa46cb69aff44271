"""Spark pipelines that parse chat trade alerts into a trade ledger and report on its wallets."""

__version__ = "0.1.0"
