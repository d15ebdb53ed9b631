"""Session helpers: where jobs may write shared intermediate data."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class MissingSharedDirError(RuntimeError):
    """Raised when the session names no shared folder for intermediate data."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor and the Spark driver must see this folder, so jobs keep
    checkpoints, staged tables and warehouse runs below it.  A session
    without the setting cannot run the loaders.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    raise MissingSharedDirError(
        "set spark.checkpoint.dir to a folder every executor can read and write"
    )


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder name below the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/starload/{kind}-{uuid.uuid4().hex[:12]}"


def packed(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces its folder; its files are about a third smaller than with Parquet's default codec."""
    return df.write.mode("overwrite").option("compression", "zstd")


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Spark splits a hot key of a join only when both sides come straight from a shuffle.
    The side of an aggregate or ``distinct`` on the join key does, once it is written.
    """
    path = new_folder(df.sparkSession, kind)
    packed(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_missing_path(err: AnalysisException) -> bool:
    """Whether a read failed because its folder does not exist, and for no other reason."""
    return err.getCondition() == "PATH_NOT_FOUND"
