"""Structured Streaming jobs: triage of the landing feed, alerts, dedupe, counts."""
