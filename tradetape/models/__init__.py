"""Ledger-based models for skill, profit, dormancy, styles, recommendations and pump schemes."""
