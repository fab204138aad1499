"""Batch jobs: each function takes DataFrames and returns a DataFrame (a lazy plan)."""
