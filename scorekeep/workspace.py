"""Where jobs write their published tables and lineage cuts.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir`` (or set with
``SparkContext.setCheckpointDir``).  Jobs read that setting from the session.  Only a
local session without one gets a fresh folder of its own, so tests and single-machine
runs need no configuration.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "spark.scorekeep.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running scorekeep jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scorekeep-checkpoints-"))
    return sc.getCheckpointDir()


def saved(table: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write a table to a new folder of the shared checkpoint folder and read it from there.

    Later steps then start from files that every executor sees, so a lost executor costs only
    its own tasks. The folder stays until whoever owns the checkpoint folder clears it.
    """
    path = f"{checkpoint_dir(table.sparkSession)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path, partitionBy=list(partition_by) or None)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder of published tables: ``spark.scorekeep.outputDir`` when set, else a
    folder inside the shared checkpoint folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/published"


def output_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """New folder for one run of a job over one data folder.

    Runs never share a folder, so tables that earlier runs returned stay readable. The folders of
    one data folder lie together and sort by time: the last one is the published version."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    run = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    return f"{output_root(spark)}/{name}/{source}/{run}"


def declare_complete(spark: SparkSession, name: str, data_dir: str, path: str) -> None:
    """Put the reports that a run wrote into ``path`` in force; call it when all of them are written."""
    folder = output_path(spark, f"{name}_complete", data_dir)
    spark.createDataFrame([(path,)], "value string").coalesce(1).write.text(folder)


def published_path(spark: SparkSession, name: str, data_dir: str) -> str | None:
    """Folder of the last run that was declared complete.  A run that stopped halfway is never that one."""
    runs = output_path(spark, f"{name}_complete", data_dir).rsplit("/", 1)[0]
    try:
        return spark.read.text(f"{runs}/*").agg(F.max("value")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
