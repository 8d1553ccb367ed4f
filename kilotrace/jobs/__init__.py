"""Batch jobs that persist their results: the five-stage weekly pipeline and table maintenance."""
