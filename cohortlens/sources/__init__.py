"""Readers of the clinical tables, validation into typed tables, and file sinks."""
