"""Models trained on human review labels, posts and embeddings."""
