"""Profile text embeddings with a configurable model."""
