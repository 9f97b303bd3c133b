"""Column expressions: identifiers, labels, dates and byte-string helpers."""
