"""Structured Streaming jobs: value counts and scoring over arriving files."""
