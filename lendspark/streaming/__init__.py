"""Structured Streaming jobs over loan-event messages and landing folders."""
