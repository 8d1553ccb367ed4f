"""Structured Streaming jobs that keep tables current as GPS rows and diary corrections arrive."""
