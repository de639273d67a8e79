"""Structured Streaming jobs that keep station tables current as data arrives."""
