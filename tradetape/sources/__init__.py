"""Data sources and sinks: input tables, exports, the stored ledger and databases."""
