"""Structured Streaming jobs. Each converges to the batch result and resumes after a restart.

Each `run_` function takes source, target and checkpoint folders. By default it processes all
available data, stops, and returns the stored result. With `TriggerConfig(every=...)` it keeps
running.
"""
