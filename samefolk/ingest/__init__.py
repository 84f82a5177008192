"""Ingestion of raw JSON payloads and load files into typed per-platform tables."""
