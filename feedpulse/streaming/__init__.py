"""Structured Streaming jobs: checkpointed loads with idempotent sinks, and running reports."""
