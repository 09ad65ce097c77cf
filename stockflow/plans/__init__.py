"""Batch analytics over the exported ledger and master tables.

Each analysis is a function that takes DataFrames and returns a DataFrame. A matching `run_`
function reads the inputs from a source directory and, if the result is persisted, writes it to a
target directory.
"""
