"""Structured Streaming jobs: scoring, vetting, archiving, store delivery and live reports."""
