"""Structured Streaming jobs over the workplace event topic."""
