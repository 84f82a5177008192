"""Profiles with nested posts, their text representation, and their change history."""
