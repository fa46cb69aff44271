"""Reports on wallets, positions and tokens. Each takes ledger rows and returns a DataFrame."""
