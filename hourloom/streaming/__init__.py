"""Structured Streaming ingestion of drops and weather responses."""
