"""Structured Streaming jobs: incremental upserts and running reports with checkpoints."""
