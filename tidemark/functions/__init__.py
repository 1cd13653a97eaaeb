"""Column expressions: declared types, casts, bound checks and timestamps."""
