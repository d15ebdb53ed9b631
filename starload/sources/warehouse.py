"""The warehouse store: staged Parquet tables published through a manifest.

Parquet folders accept no in-place ``UPDATE``, ``DELETE`` or ``MERGE``, and
overwriting a folder that the same plan reads destroys it.  So every change
is "compute the next data, write it to a new folder, publish":

* ``runs/<run>/<Table>``  staged data of one load run;
* ``_manifest/seq=<n>``   one small Parquet file per publish, naming the
                          folders of every table; the highest complete
                          sequence number is what readers see.

A table is one or more parts, each a plain folder.  Dimensions and the calendar have one
part.  Facts have one per order month, and the change log one per run, so a run replaces or adds
single parts and leaves the others as stored.

Publishing writes a single new manifest file, so readers switch from one
complete set of tables to the next at once, and a run that stops before its
publish leaves the previous tables readable.  Run ids are derived from the
publish sequence, so a restarted run writes over its own staged folders
instead of duplicating them.  One writer per warehouse is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, StructField, StructType

from starload.runtime import is_missing_path, new_folder, packed
from starload.sources.extracts import SchemaMismatchError, check_schema
from starload.sources.schemas import FACT_CHANGES, FACT_CHANGES_SCHEMA, WAREHOUSE_TABLES, warehouse_schemas

MONTH = "MonthKey"
MANIFEST_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("part", StringType()),
    StructField("path", StringType()),  # null: the table has no parts
    StructField("rows", LongType()),
    StructField("run_id", StringType()),
])


@dataclass(frozen=True)
class Part:
    """A folder of a table's data and the rows in it."""

    path: str
    rows: int


Parts = dict[str, Part]  # by part name; a table stored as a whole has the one part ""


def extracts_of(table: str) -> str:
    """The manifest's entry that lists a table's extracts, one part for each date."""
    return f"{table}.extracts"


class Warehouse:
    """A folder-based star warehouse with staged writes and atomic publishing."""

    def __init__(self, spark: SparkSession, root: str, flag_type: DataType = IntegerType()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = warehouse_schemas(flag_type)
        self._published: dict[str, Parts] | None = None
        self._seq: int | None = None

    @classmethod
    def create(cls, spark: SparkSession, flag_type: DataType = IntegerType()) -> "Warehouse":
        """A new, empty warehouse in a fresh folder below the shared folder."""
        wh = cls(spark, new_folder(spark, "warehouse"), flag_type)
        wh._published, wh._seq = {}, 0
        return wh

    # ----------------------------------------------------------------- manifest
    def _load_manifest(self) -> None:
        try:
            m = self.spark.read.parquet(f"{self.root}/_manifest")
        except AnalysisException as err:
            if not is_missing_path(err):  # an unreadable manifest is no new warehouse
                raise
            self._published, self._seq = {}, 0
            return
        latest = m.agg(F.max("seq")).first()[0]
        published: dict[str, Parts] = {}
        for r in m.where(F.col("seq") == latest).collect():
            parts = published.setdefault(r.table_name, {})
            if r.path is not None:
                parts[r.part] = Part(r.path, r.rows)
        self._published, self._seq = published, int(latest)

    @property
    def published(self) -> dict[str, Parts]:
        """The published version's parts, by table name."""
        if self._published is None:
            self._load_manifest()
        return {table: dict(parts) for table, parts in self._published.items()}

    @property
    def sequence(self) -> int:
        """Number of publishes so far (0 for a new warehouse)."""
        if self._seq is None:
            self._load_manifest()
        return self._seq

    def next_run_id(self, label: str) -> str:
        """Run id for the next publish; the same until that publish happens."""
        return f"r{self.sequence + 1:05d}-{label}"

    def publish(self, run_id: str, tables: dict[str, Parts]) -> None:
        """Make ``tables`` visible together, in one write; tables not named stay as they are."""
        current = self.published | tables
        seq = self.sequence + 1
        rows = [(table, name, part.path, part.rows, run_id) for table, parts in sorted(current.items())
                for name, part in sorted(parts.items()) or [("", Part(None, 0))]]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/_manifest/seq={seq}"))
        self._published, self._seq = current, seq

    def has_published(self, label: str) -> bool:
        """Whether a run with this label has been published."""
        if not self.sequence:
            return False
        manifest = self.spark.read.parquet(f"{self.root}/_manifest")
        return not manifest.where(F.col("run_id").endswith(f"-{label}")).isEmpty()

    def applied_extracts(self, table: str) -> list[dt.date]:
        """Dates of the extracts that the published table holds, ascending."""
        return sorted(dt.date.fromisoformat(d) for d in self.published.get(extracts_of(table), {}))

    # ------------------------------------------------------------------ tables
    def stage_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def stage(self, run_id: str, table: str, df: DataFrame) -> Parts:
        """Write ``df`` as the staged ``table`` of a run, with the declared schema.

        The rows are counted by the write itself (no second pass over the data).
        """
        path = self.stage_path(run_id, table)
        schema = self.schemas.get(table)
        if schema is not None:
            df = conform(df, schema, table)
        return {"": Part(path, write_counted(df, path))}

    def stage_months(self, run_id: str, table: str, df: DataFrame, date_key: str) -> Parts:
        """Write ``df`` with one part for each month of ``date_key`` (``yyyyMMdd``).

        Months with few rows are written by one task, months with many by several.
        """
        path = self.stage_path(run_id, table)
        schema = self.schemas[table]
        monthly = StructType([*schema.fields, StructField(MONTH, IntegerType())])
        if MONTH in df.columns:  # its rows are together already
            by_month = conform(df, monthly, table)
        else:
            by_month = conform(df, schema, table).withColumn(MONTH, (F.col(date_key) / 100).cast("int")).hint("rebalance", MONTH)
        packed(by_month).partitionBy(MONTH).parquet(path)
        stored = self.spark.read.schema(monthly).parquet(path)
        counts = stored.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n")).collect()  # from the files' footers
        return {str(r[MONTH]): Part(f"{path}/{MONTH}={r[MONTH]}", r.n) for r in counts}

    def read_parts(self, parts: Parts, table: str) -> DataFrame:
        """The rows of some parts of a table, with its declared schema.

        Stored columns that differ from the declared ones (for example an ``IsCurrent`` flag of the
        other convention) raise, and so does a folder that cannot be read.
        """
        schema = FACT_CHANGES_SCHEMA if table == FACT_CHANGES else self.schemas[table]
        if not parts:
            return self.spark.createDataFrame([], schema)
        paths = [p.path for p in parts.values()]
        check_schema(self.spark.read.parquet(paths[0]).schema, schema, table)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, table: str) -> DataFrame:
        """``scan_warehouse``: the published table; one never published reads as empty, with the full schema."""
        return self.read_parts(self.published.get(table, {}), table)

    def count(self, table: str) -> int:
        """Rows of the published table, as counted when its parts were written."""
        return sum(p.rows for p in self.published.get(table, {}).values())

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schemas[table])

    def write_side_table(self, run_id: str, name: str, df: DataFrame) -> str:
        """Write a report or quarantine table of a run (not part of the star)."""
        path = f"{self.root}/runs/{run_id}/{name}"
        packed(df).parquet(path)
        return path

    def read_side_table(self, run_id: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/runs/{run_id}/{name}")

    def create_views(self, prefix: str = "") -> None:
        """Make the published tables readable in SQL by name, as session views."""
        for table in WAREHOUSE_TABLES:
            self.read(table).createOrReplaceTempView(f"{prefix}{table}")


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet to ``path`` (replacing it) and return its row count."""
    obs = Observation()
    packed(df.observe(obs, F.count(F.lit(1)).alias("rows"))).parquet(path)
    return int(obs.get["rows"])


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast ``df`` to a declared schema, by column name.

    Casts only between types that hold the same values (for example an
    integer key to bigint); a text flag into an integer column raises.
    """
    cols = []
    found = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in found:
            raise SchemaMismatchError(f"{table}: missing column {f.name}")
        have = found[f.name]
        if have != f.dataType and (isinstance(have, StringType) != isinstance(f.dataType, StringType)):
            raise SchemaMismatchError(
                f"{table}: column {f.name} is {have.simpleString()}, declared {f.dataType.simpleString()}")
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name) if have != f.dataType else F.col(f.name))
    return df.select(*cols)

