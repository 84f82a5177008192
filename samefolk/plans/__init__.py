"""End-to-end pipelines that run the other jobs in sequence."""
