"""Batch jobs. Each takes DataFrames and parameters, plus a store if it persists tables."""
