"""Corrections to loaded history: extracts that land late, and extracts taken back.

A type-2 dimension is what its extracts say, each from its own date until the next one.  So a late
extract is put in its place by revising only the stretch of history that it speaks for, and a faulty one is
taken out by giving that stretch back to the extracts before it.  The result is the history that
loading the remaining extracts in date order gives; only surrogate keys can differ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import key_of_date
from starload.operators.scd2 import revise_history
from starload.plans.loads import (
    IncrementalOptions,
    _Run,
    customers_spec,
    merge_facts,
    products_spec,
    replay_dimension,
    replay_loads,
)
from starload.plans.star import Snapshot, dim_customers_source, dim_products_source, fact_orders_source
from starload.sources.extracts import as_date, read_sources, rejected_keys_by_extract
from starload.sources.schemas import BUSINESS_KEYS
from starload.sources.warehouse import Part, Warehouse, extracts_of
from starload.specs import DimensionSpec


def _states_before(dim: DataFrame, spec: DimensionSpec, key: int) -> DataFrame:
    """Every member with its values just before a date key; ``_exists`` is false for those without any."""
    before = dim.where((F.col(spec.start_col) < key) & (F.col(spec.end_col).isNull() | (F.col(spec.end_col) >= key)))
    held = before.select(*spec.source_columns, F.lit(True).alias("_exists"))
    members = dim.select(*spec.business_key).distinct()
    return members.join(held, list(spec.business_key), "left").withColumn("_exists", F.col("_exists").isNotNull())


def _states_at(dim: DataFrame, source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every member of the source or the dimension; ``_exists`` is false for those the source lacks."""
    here = source.select(*spec.source_columns, F.lit(True).alias("_exists"))
    gone = dim.select(*spec.business_key).distinct().join(source, list(spec.business_key), "left_anti").withColumn("_exists", F.lit(False))
    return here.unionByName(gone, allowMissingColumns=True)


def revise_dimension(run: _Run, sources: dict[str, DataFrame], which: str, extract_date: dt.date, withdraw: bool = False,
                     opts: IncrementalOptions = IncrementalOptions()) -> int:
    """Stage a dimension with a late extract put in its place, or with an applied one taken out; returns its rows.

    An extract speaks for a member from its own date until the next applied extract that does, so only
    that stretch of the history changes.  Extracts that reject a member's key (conflicting rows) say nothing about it.
    """
    spec, view, table = ((products_spec(opts), dim_products_source, "product_extracts") if which == "DimProducts" else
                         (customers_spec(opts), dim_customers_source, "customer_extracts"))
    keys, source_keys = list(spec.business_key), BUSINESS_KEYS[table]
    dim, start = run.wh.read(which), key_of_date(extract_date)
    later = [d for d in run.wh.applied_extracts(which) if d > extract_date]
    snap = Snapshot(sources, extract_date, run.scratch("sources"))
    states = _states_before(dim, spec, start) if withdraw else _states_at(dim, view(snap), spec)
    rejected = snap.rejected(table).select(*[F.col(a).alias(b) for a, b in zip(source_keys, keys)])
    states = states.join(rejected, keys, "left_anti")

    following = F.array(*[F.lit(key_of_date(d)) for d in later]) if later else F.array().cast("array<int>")
    silent = rejected_keys_by_extract(sources[table].where(F.col("extract_date").isin(later)), source_keys)
    silent = silent.groupBy(*[F.col(a).alias(b) for a, b in zip(source_keys, keys)]).agg(
        F.collect_set(F.date_format("extract_date", "yyyyMMdd").cast("int")).alias("_silent"))  # an entry per extract at most
    speaking = F.array_except(following, F.coalesce("_silent", F.array().cast("array<int>")))
    states = states.join(silent, keys, "left").withColumn("_until", F.get(speaking, F.lit(0))).drop("_silent")
    rows = run.stage(which, revise_history(dim, states, spec, opts.conv, start, run.scratch(which)))
    applied = run.parts(extracts_of(which))
    name = extract_date.isoformat()
    run.staged[extracts_of(which)] = {d: p for d, p in applied.items() if d != name} if withdraw else applied | {name: Part(run.run_id, 0)}
    return rows


def revise_extract(wh: Warehouse, sources: dict[str, DataFrame], extract_date, withdraw: bool = False) -> bool:
    """Load an extract that lands after later ones, or take a loaded one back; returns whether anything was published.

    Both dimensions are revised, and the facts of the newest extract that remains are merged against them.
    All tables are published together, after their keys were checked.
    """
    d = as_date(extract_date)
    applied = wh.applied_extracts("FactOrders")
    if withdraw and d not in applied:
        return False
    remaining = sorted({*applied, d} - ({d} if withdraw else set()))
    if not remaining:
        raise ValueError(f"{d} is the only extract loaded; empty the warehouse instead")
    run = _Run(wh, f"{'without' if withdraw else 'late'}-{d.isoformat()}")
    for which in ("DimProducts", "DimCustomers"):
        revise_dimension(run, sources, which, d, withdraw)
    newest = Snapshot(sources, remaining[-1], run.scratch("newest"))
    facts = fact_orders_source(newest, *[run.read(t) for t in ("DimProducts", "DimCustomers", "DimDates")])
    merge_facts(run, facts, key_of_date(remaining[-1]))
    run.require_foreign_keys()
    run.staged[extracts_of("FactOrders")] = {a.isoformat(): Part(run.run_id, 0) for a in remaining}
    run.publish()
    return True


def sync_dim_products_late_extract(spark: SparkSession, source_dir: str, late="1999-07-01", through="2000-07-01") -> DataFrame:
    """DimProducts after one extract lands when all others are loaded: the same history as in date order."""
    sources, late = read_sources(spark, source_dir), as_date(late)
    wh = Warehouse.create(spark)
    on_time = {t: df.where(F.col("extract_date") != F.lit(late)) for t, df in sources.items()}
    replay_dimension(wh, on_time, "DimProducts", through)
    run = _Run(wh, f"late-{late.isoformat()}")
    revise_dimension(run, sources, "DimProducts", late)
    run.publish()
    return wh.read("DimProducts")


def withdraw_loaded_extract(spark: SparkSession, source_dir: str, withdrawn="1999-07-01", through="2000-07-01") -> DataFrame:
    """DimCustomers after a loaded extract is taken back, as if it had never been loaded."""
    sources = read_sources(spark, source_dir)
    wh = Warehouse.create(spark)
    replay_loads(wh, sources, through)
    revise_extract(wh, sources, withdrawn, withdraw=True)
    return wh.read("DimCustomers")
