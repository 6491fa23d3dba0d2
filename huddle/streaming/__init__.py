"""Structured Streaming jobs over tracking rows as they arrive."""
