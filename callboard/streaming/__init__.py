"""Structured Streaming jobs: live dashboards, mirrors, landing ingestion."""
