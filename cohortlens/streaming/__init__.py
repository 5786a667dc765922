"""Streaming ingestion and continuous detection over the bedside reading stream."""
