"""Column expressions for track keys, text normalisation, JSON, HTML, timestamps and vectors."""
