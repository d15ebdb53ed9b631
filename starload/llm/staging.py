"""Intermediate tables in the cluster's shared folder.

A staged table is written once and read back, so a lost executor costs only
its own tasks, and row numbers or blocks made by the writing job stay fixed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.runtime import new_folder


def stage(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` under a fresh shared folder and return the table read back."""
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_by(df: DataFrame, kind: str, key: str, parts: int) -> DataFrame:
    """Like ``stage``, with the rows in ``parts`` buckets by ``key``: grouping by it needs no shuffle.

    Only tables of a catalog can have buckets.  The table's entry is dropped at once; its files stay.
    """
    spark, name = df.sparkSession, f"spark_catalog.default.staged_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(parts, key).option("path", new_folder(spark, kind)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def read_table(spark, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffle_parts(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_of(column: str = "text"):
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
