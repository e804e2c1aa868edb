"""Structured Streaming jobs for CDC topics, server logs and audit trails."""
