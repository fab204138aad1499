"""Keep the newest version of each keyed record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Written as ``row_number() = 1`` so the optimizer plans a partial window-group limit
    before the shuffle: each map task already drops the older copies it holds, and only
    survivors cross the network.  Rows sharing key and version must be identical, so the
    pick among them does not matter.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_latest_rn", F.row_number().over(w)).filter("_latest_rn = 1").drop(
        "_latest_rn"
    )
