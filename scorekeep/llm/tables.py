"""Helpers all corpus operators share: tables saved between steps and functions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scorekeep.workspace import saved


def numbered(docs: DataFrame) -> DataFrame:
    """``row_id``, ``doc_id`` and ``text`` of every row, nothing else.

    The numbers tell repeated rows apart. They hold for a single read: the next one may cut the
    files into other pieces and number the rows anew. To find rows again, save this table or start
    from ``stored`` documents.
    """
    return texts_of(_with_ids(docs))


def stored(docs: DataFrame) -> DataFrame:
    """The documents with a number each: ``row_id``, and ``row`` with all their columns.

    Every later read gives each row the same number. That is its ``doc_id`` where all ids are there
    and differ, and nothing is written. Otherwise the documents are saved with new numbers.
    """
    doc_id = F.col("doc_id").cast("long")
    found = docs.agg(F.count("*").alias("rows"), F.count_distinct(doc_id).alias("ids")).first()
    if found["rows"] == found["ids"]:
        return _with_ids(docs, doc_id)
    return saved(_with_ids(docs), "documents")


def _with_ids(docs: DataFrame, row_id: Column | None = None) -> DataFrame:
    row_id = F.monotonically_increasing_id() if row_id is None else row_id
    return docs.select(row_id.alias("row_id"), F.struct("*").alias("row"))


def texts_of(rows: DataFrame) -> DataFrame:
    """``row_id``, ``doc_id`` and ``text`` of stored documents."""
    return rows.select(
        "row_id", F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.text").cast("string").alias("text")
    )


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The stored documents, with all their columns, whose ``row_id`` is not in ``dropped``.

    The numbers are saved first. Spark then knows their size, and moves no document to drop a few.
    """
    return rows.join(saved(dropped.select("row_id"), "dropped"), "row_id", "left_anti").select("row.*")


def per_text(
    make: Callable[[], Callable[[str], Any]], returns: DataType
) -> Callable[[str | Column], Column]:
    """Column function that applies a Python function to each whole text; null counts as empty.

    ``make`` runs once a task and returns that function, so models and caches are set up once.
    """
    arrow_type = to_arrow_type(returns)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for texts in batches:
            yield pa.array([function(text or "") for text in texts.to_pylist()], arrow_type)

    return F.arrow_udf(run, returns)
