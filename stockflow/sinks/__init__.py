"""Append-only sinks. They add folders and never overwrite or delete anything under a target."""
