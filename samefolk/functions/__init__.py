"""Column expressions for text, strict JSON, vectors, ids and deterministic sampling."""
