"""scorekeep: tournament results, fantasy leagues and pick'em contests on Spark.

Every job is a composition of DataFrame transformations:

* ``sources``   -- readers for the raw tables and file formats, plus report sinks.
* ``functions`` -- column expressions (stage classification, scoring rules, parsing).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (latest row per key,
  side mirroring, tie-aware ranking, forward fill, run lengths).
* ``plans``     -- the batch jobs: matches, fantasy standings, sheets, predictions,
  analytics and audits.
* ``streaming`` -- Structured Streaming jobs over match fetches.
* ``jobs``      -- one ``(spark, data_dir)`` entry point per published table.
"""

from scorekeep.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
