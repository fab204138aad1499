"""Labelled documents for the models that are trained here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def training_rows(rows: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """Rows of all labelled documents outside the held-out fold, with their ``label`` (0 or 1).

    Labels that are null are left out; an id with several labels counts as 1 if any of them is.
    """
    return _labelled(rows, _known(labels, label, folds, held_out))


def training_sample(rows: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """``training_rows`` of at most ``most`` documents, taken in the order of a hash of their ids."""
    known = _known(labels, label, folds, held_out).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most)
    # At most ``most`` ids are sent to the documents, so that only labelled texts move.
    return _labelled(rows, F.broadcast(known))


def _known(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    return (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(folds) != held_out))
        .groupBy(F.col("doc_id").cast("long").alias("labelled_id"))
        .agg(F.max(label).cast("int").alias("label"))
    )


def _labelled(rows: DataFrame, known: DataFrame) -> DataFrame:
    return rows.join(known, F.col("doc_id") == F.col("labelled_id")).drop("labelled_id").dropDuplicates(["doc_id"])
