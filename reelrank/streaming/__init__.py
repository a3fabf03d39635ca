"""Structured Streaming jobs. All accept late data and resume from their checkpoints after a restart."""
