"""Cross-platform profile matching and master record grading."""
