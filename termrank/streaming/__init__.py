"""Structured Streaming jobs that keep counts, loads, answers and the index current as input arrives."""
