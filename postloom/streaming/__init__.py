"""Structured Streaming jobs that incrementally update tables as collected data arrives."""
