"""Batch jobs that take DataFrames, write their outputs to the given paths and are safe to rerun."""
