"""Structured Streaming versions of the ingestion and mart jobs."""
