"""Structured Streaming jobs: watermarked, checkpointed and restartable."""
