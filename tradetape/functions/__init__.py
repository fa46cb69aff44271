"""Column expressions for alert parsing, decimal arithmetic, UTC timestamps and trade metrics."""
