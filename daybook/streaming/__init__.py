"""Incremental loads over file streams with checkpoints."""
