"""Column expressions: exact decimals, UTC time arithmetic, text and JSON helpers."""
