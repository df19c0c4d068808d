"""Structured Streaming jobs that can be stopped and resumed from a checkpoint."""
