"""Column expressions for UTC date and time arithmetic, row keys and cell encoding."""
