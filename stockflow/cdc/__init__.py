"""Change data capture: flatten a database's snapshot and log into changes and apply them to tables.

A flattened change is a table row plus its log position `__seq` and the metadata columns
`__deleted`, `__op` and `__source_ts_ms`. Changes may arrive late and more than once. They are
ordered by log position alone, and rows with the same position are duplicates.
"""
