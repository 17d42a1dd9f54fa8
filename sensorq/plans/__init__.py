"""Composite jobs and join planning helpers."""
