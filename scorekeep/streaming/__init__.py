"""Structured Streaming jobs over match fetches.

Fetches arrive as Parquet files in a landing folder.  Every micro-batch is merged into a table of
current matches (``CurrentMatchesTable``), and the live standings are updated for the leagues it
touches.  Each step is idempotent, so a batch replayed after a failure or a restart gives the same
result, and the final state does not depend on how the fetches were split into batches or in
which order they arrived.
"""
