"""Parquet tables of the results service, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorekeep import schemas


class Tables:
    """The raw tables under one folder, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def match_log(self) -> DataFrame:
        return self._read("match_log", schemas.MATCH_LOG)

    def season_events(self) -> DataFrame:
        return self._read("season_events", schemas.SEASON_EVENTS)

    def roster_lines(self) -> DataFrame:
        return self._read("roster_lines", schemas.ROSTER_LINES)

    def contests(self) -> DataFrame:
        return self._read("contests", schemas.CONTESTS)

    def sheet_rows(self) -> DataFrame:
        return self._read("sheet_rows", schemas.SHEET_ROWS)

    def team_logos(self) -> DataFrame:
        return self._read("team_logos", schemas.TEAM_LOGOS)
