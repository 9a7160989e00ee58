"""Column expressions for text: case folding, search patterns, white-space keys, length limits."""
