"""Structured Streaming jobs over the live-event topic."""
