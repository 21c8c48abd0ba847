"""Column expressions: parsers for dirty text, the trading calendar and row-level helpers."""
