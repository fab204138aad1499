"""The current version of every match, as a table that micro-batches merge into.

Each batch is reduced to the newest fetch per match and written as a run of its own, so it costs what it
brings. Runs are merged in levels: when ``RUNS_A_LEVEL`` runs of one level are in force, they become one of
the next level. So only a few runs are ever read, and a fetch is rewritten once a level. Which runs are
in force is written last. Files that are in force are never changed, so a batch that stops halfway, or is
replayed, changes nothing for readers and leaves the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep import schemas
from scorekeep.operators.latest import latest_per_key
from scorekeep.plans.matches import CURRENT_COLUMNS

RUNS_A_LEVEL = 8


def read_if_there(reader, *args, **options) -> DataFrame | None:
    """What a reader's function returns, or None where nothing was written yet."""
    try:
        return reader(*args, **options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class CurrentMatchesTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _runs(self, before: int | None = None) -> list[tuple[int, str]]:
        """Level and name of the runs in force, oldest first, now or before a step."""
        states = read_if_there(self.spark.read.schema("level int, run string, step long").json, f"{self.path}/in_force")
        if states is None:
            return []
        known = states if before is None else states.where(F.col("step") < before)
        last = known.agg(F.max("step").alias("step")).first()["step"]
        if last is None:
            return []
        return sorted(((row.level, row.run) for row in states.where(F.col("step") == last).collect()), key=lambda run: (-run[0], run[1]))

    def _put_in_force(self, runs: list[tuple[int, str]], step: int) -> None:
        state = self.spark.createDataFrame(runs, "level int, run string").coalesce(1)
        state.write.mode("overwrite").json(f"{self.path}/in_force/step={step}")

    def _write(self, rows: DataFrame, run: str) -> None:
        # In the order of events, so that readers of a few events can skip most of a file.
        newest = latest_per_key(rows.select(*CURRENT_COLUMNS), ["match_id"], "fetched_at")
        newest.sortWithinPartitions("event_id").write.mode("overwrite").parquet(f"{self.path}/runs/{run}")

    def _read(self, runs: list[tuple[int, str]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], schemas.CURRENT_MATCHES)
        return self.spark.read.schema(schemas.CURRENT_MATCHES).parquet(*(f"{self.path}/runs/{run}" for _, run in runs))

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch of flattened fetches.  Steps are even for batches and odd for the table as a whole."""
        runs, level, name = self._runs(before=2 * batch_id), 0, f"{batch_id:012}-0"
        self._write(rows, name)
        runs.append((0, name))
        while len(full := [run for run in runs if run[0] == level]) >= RUNS_A_LEVEL:
            level += 1
            name = f"{batch_id:012}-{level}"
            self._write(self._read(full), name)
            runs = [run for run in runs if run not in full] + [(level, name)]
        self._put_in_force(runs, 2 * batch_id)

    def compact(self, batch_id: int) -> None:
        """Merge all runs up to a batch into one, which has one row per match."""
        runs = self._runs()
        if len(runs) > 1:
            name = f"{batch_id:012}-all"
            self._write(self._read(runs), name)
            self._put_in_force([(max(level for level, _ in runs), name)], 2 * batch_id + 1)

    def versions(self) -> DataFrame:
        """The rows of all runs in force: a match may have one in each."""
        return self._read(self._runs())

    def read(self) -> DataFrame:
        """One row per match: its newest fetch of all batches so far."""
        runs = self._runs()
        rows = self._read(runs).select(*CURRENT_COLUMNS)
        return rows if len(runs) == 1 else latest_per_key(rows, ["match_id"], "fetched_at")
