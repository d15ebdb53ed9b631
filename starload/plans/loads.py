"""Load pipelines: full reload, incremental load and history replays.

Both pipelines stage every table of a run under the run's folder, check the
staged star's foreign keys once, and only then publish all tables in one
manifest write.  Readers keep seeing the previous run until then, and a run
that stops part-way can simply be started again: it recomputes from the
published tables and writes over its own staged folders.

Each step reports ``(Step, Object, Status, Rows, Message)``: status 1 or -1,
and rows the row count of the step's table afterwards.  With
``on_error="stop"`` the first failure ends the run; ``"continue"`` runs the
remaining steps, as the legacy T-SQL loader's scripts do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload.functions.calendar import DEFAULT_END, DEFAULT_START, fill_dim_dates
from starload.functions.columns import key_of_date, parse_date
from starload.operators.integrity import validate_foreign_keys
from starload.operators.keys import assign_surrogate_keys, max_key
from starload.operators.merge import DELETE, INSERT, UNCHANGED, UPDATE, apply_changes, merge_actions, merge_conflicts, merged_table, row_changes
from starload.operators.scd2 import check_flag_type, scd2_sync, stamp_version
from starload.plans.star import (
    CUSTOMERS,
    FACT_COLUMNS,
    FACT_KEY,
    FOREIGN_KEYS,
    PRODUCTS,
    Snapshot,
    dim_customers_source,
    dim_products_source,
    fact_orders_source,
    quarantined_lines,
    rejected_customers,
    rejected_products,
    unknown_members,
)
from starload.runtime import packed
from starload.sources.extracts import any_null, as_date, extract_dates, key_text, read_sources
from starload.sources.schemas import BUSINESS_KEYS, FACT_CHANGES, FACT_CHANGES_SCHEMA, STATUS_SCHEMA
from starload.sources.warehouse import MONTH, Part, Parts, Warehouse, extracts_of, write_counted
from starload.specs import FLUSH_FILL, INCREMENTAL, DimensionSpec, FlagConvention

StepFn = Callable[[], tuple[int, bool, str]]


class StepFailed(RuntimeError):
    """A load step could not complete; ``rows`` is its table's count afterwards."""

    def __init__(self, message: str, rows: int = 0):
        super().__init__(message)
        self.rows = rows


class LoadFailed(RuntimeError):
    """A load did not complete, so its tables are not what was asked for."""


@dataclass
class StepResult:
    step: int
    name: str
    status: int
    rows: int
    message: str


def _message(err: BaseException) -> str:
    return f"{type(err).__name__}: {str(err).strip()}"


def run_steps(steps: list[tuple[str, StepFn, Callable[[], int] | None]], on_error: str = "stop",
              first_step: int = 1) -> list[StepResult]:
    """``load_status_report``: run steps in order, catching each step's error.

    A step returns ``(rows, ok, message)``; an exception marks it -1 with the
    error text, its rows taken from the optional third element.
    """
    if on_error not in ("stop", "continue"):
        raise ValueError("on_error must be 'stop' or 'continue'")
    results: list[StepResult] = []
    for i, (name, fn, rows_after_failure) in enumerate(steps, first_step):
        try:
            rows, ok, message = fn()
            results.append(StepResult(i, name, 1 if ok else -1, int(rows), message))
        except Exception as err:  # each step's failure is reported, as a status row
            rows = getattr(err, "rows", None)
            if rows is None and rows_after_failure is not None:
                try:
                    rows = rows_after_failure()
                except Exception:
                    rows = 0
            results.append(StepResult(i, name, -1, int(rows or 0), _message(err)))
        if results[-1].status != 1 and on_error == "stop":
            break
    return results


def status_frame(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    rows = [(r.step, r.name, r.status, r.rows, r.message) for r in results]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def require_success(results: list[StepResult]) -> None:
    """Raise ``LoadFailed`` with every failed step's message, if there is one."""
    failed = [f"{r.name}: {r.message}" for r in results if r.status != 1]
    if failed:
        raise LoadFailed("; ".join(failed))


def rejected_source_rows(snap: Snapshot) -> DataFrame:
    """Every source row with a null or conflicting key, whole, as JSON, with table, key and reason."""
    parts = []
    for table in snap.sources:
        rows, keys = snap.table(table), BUSINESS_KEYS[table]
        conflicting = snap.rejected(table).withColumn("_reason", F.lit("conflicting_key"))
        reason = F.when(any_null(keys), F.lit("null_key")).otherwise(F.col("_reason"))
        marked = rows.join(conflicting, list(keys), "left").withColumn("_reason", reason).where(F.col("_reason").isNotNull())
        key = F.when(F.col("_reason") == "conflicting_key", key_text(keys))
        parts.append(marked.select(
            F.lit(table).alias("table_name"), key.alias("business_key"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*rows.columns)).alias("row_json")))
    return reduce(DataFrame.unionByName, parts)


def write_quarantine(wh: Warehouse, run_id: str, snap: Snapshot) -> None:
    """Store what a run sets aside: a report by key, the fact lines and the rejected source rows as JSON."""
    wh.write_side_table(run_id, "QuarantinedLines", quarantined_lines(snap))
    wh.write_side_table(run_id, "Quarantine", source_quarantine(snap, wh.read_side_table(run_id, "QuarantinedLines")))
    wh.write_side_table(run_id, "QuarantinedRows", rejected_source_rows(snap))


def store_reports(run: "_Run", results: list[StepResult], aside: Future) -> None:
    """Store a run's status report.  If the quarantine could not be written, the last step has failed."""
    err = aside.exception()
    if err is not None:
        last = results[-1]
        results[-1] = StepResult(last.step, last.name, -1, last.rows, f"{last.message}; rejected rows not stored: {_message(err)}")
    run.wh.write_side_table(run.run_id, "StatusReport", status_frame(run.spark, results))


def source_quarantine(snap: Snapshot, lines: DataFrame) -> DataFrame:
    """What one run sets aside: rejected source keys and the quarantined fact ``lines``, with reason and rows.

    Source keys come from the snapshot's key profiles (``conflicting_key``
    per key, ``null_key`` per table); fact lines are those of conflicting
    headers and prices that do not fit decimal(10,2).  Conflicting lines
    are already listed as conflicting ``order_details`` keys.
    """
    lines = lines.where(F.col("reason") != "conflicting_line")
    line_report = lines.groupBy("order_id", "product_id", "reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("order_details").alias("table_name"),
        F.lit(snap.extract_date).alias("extract_date"),
        F.concat_ws("/", F.col("order_id").cast("string"), F.col("product_id").cast("string")).alias("business_key"),
        "reason", F.col("rows").cast("bigint"))
    return snap.quarantine_report().unionByName(line_report)


# --------------------------------------------------------------------- shared

class _Run:
    """Staged tables of one run layered over the published warehouse."""

    def __init__(self, wh: Warehouse, label: str, extract_date: dt.date | None = None):
        self.wh = wh
        self.spark = wh.spark
        self.run_id = wh.next_run_id(label)
        self.extract_date = extract_date
        self.staged: dict[str, Parts] = {}

    def parts(self, table: str) -> Parts:
        staged = self.staged.get(table)
        return self.wh.published.get(table, {}) if staged is None else staged

    def read(self, table: str) -> DataFrame:
        return self.wh.read_parts(self.parts(table), table)

    def stage(self, table: str, df: DataFrame) -> int:
        """Stage the whole table, facts by order month; returns its rows."""
        by_month = table == "FactOrders"
        self.staged[table] = self.wh.stage_months(self.run_id, table, df, "OrderDateKey") if by_month else self.wh.stage(self.run_id, table, df)
        return self.count(table)

    def count(self, table: str) -> int:
        return sum(p.rows for p in self.parts(table).values())

    def scratch(self, name: str) -> str:
        return self.wh.stage_path(self.run_id, f"_work/{name}")

    def check_foreign_keys(self) -> DataFrame:
        parents = {t: self.read(t) for t in ("DimProducts", "DimCustomers", "DimDates")}
        return validate_foreign_keys(self.read("FactOrders"), parents, FOREIGN_KEYS)

    def require_foreign_keys(self) -> None:
        failed = [r.constraint_name for r in self.check_foreign_keys().collect() if not r.passed]
        if failed:
            raise StepFailed("orphan keys: " + ", ".join(failed))

    def publish(self, tables: list[str] | None = None) -> None:
        """Publish the staged tables, or only those named; their extract counts as applied."""
        chosen = {t: p for t, p in self.staged.items() if tables is None or t in tables}
        if self.extract_date is not None:
            date = {self.extract_date.isoformat(): Part(self.run_id, 0)}
            chosen |= {extracts_of(t): self.parts(extracts_of(t)) | date for t in list(chosen) if t in self.wh.schemas}
        self.wh.publish(self.run_id, chosen)


@dataclass
class FactMerge:
    """What a merge did to the facts: keys per action, and changed keys per order month."""

    counts: dict[str, int]
    months: dict[int, int]
    changes: DataFrame

    def month_report(self, run: _Run) -> DataFrame:
        """Per order month with facts before or after: its rows now, the keys that changed, and whether it was written."""
        stored = {int(m): p.rows for m, p in run.parts("FactOrders").items()}
        rows = [(m, stored.get(m, 0), self.months.get(m, 0), m in self.months) for m in sorted({*stored, *self.months})]
        return run.spark.createDataFrame(rows, "MonthKey int, rows bigint, changed_rows bigint, rewritten boolean")


def merge_facts(run: _Run, source: DataFrame, run_key: int, accept: Callable[[DataFrame], None] = lambda changes: None) -> FactMerge:
    """Merge ``source`` into the facts, writing only the order months that change.

    Lines match on (OrderID, ProductKey).  The run's changes, with the values before and after, are written once
    and join the warehouse's lasting change log when the run is published.  A changed month is
    written anew from its stored rows and those changes; all others keep their files.
    ``accept`` sees the changes first and may raise, which spares a refused run the writing of months.
    """
    stored = run.parts("FactOrders")
    pairs = row_changes(run.read("FactOrders") if stored else None, source, FACT_KEY)
    seen = Observation()
    actions = (INSERT, UPDATE, DELETE, UNCHANGED)
    counted = pairs.observe(seen, *[F.count(F.when(F.col("action") == a, 1)).alias(a) for a in actions])
    log = counted.where(F.col("action") != UNCHANGED).withColumn("RunDate", F.lit(run_key)).select(*FACT_CHANGES_SCHEMA.names)
    path = run.wh.stage_path(run.run_id, FACT_CHANGES)
    packed(log).parquet(path)
    counts = {a: int(seen.get[a]) for a in actions}
    part = {run.run_id: Part(path, sum(counts.values()) - counts[UNCHANGED])}
    changes = run.wh.read_parts(part, FACT_CHANGES)
    accept(changes)
    if not part[run.run_id].rows:
        run.staged["FactOrders"] = stored
        return FactMerge(counts, {}, changes)

    month = lambda side: (F.col(f"OrderDateKey{side}") / 100).cast("int")
    touched = F.explode(F.array_distinct(F.array_compact(F.array(month("Before"), month("After"))))).alias(MONTH)
    months = {r[MONTH]: r.n for r in changes.select(touched).groupBy(MONTH).agg(F.count(F.lit(1)).alias("n")).collect()}
    old = {m: p for m, p in stored.items() if int(m) in months}
    written = apply_changes(run.wh.read_parts(old, "FactOrders"), changes, FACT_KEY, MONTH, month)
    new = run.wh.stage_months(run.run_id, "FactOrders", written, "OrderDateKey")
    run.staged["FactOrders"] = {m: p for m, p in stored.items() if m not in old} | new
    run.staged[FACT_CHANGES] = run.parts(FACT_CHANGES) | part
    return FactMerge(counts, months, changes)


def load_if_empty(run: _Run, table: str, build: Callable[[], DataFrame]) -> tuple[int, bool]:
    """Stage ``build()`` only when the table has no rows; returns (rows, wrote).

    The test is whether the table holds rows, not whether it exists.
    """
    if not run.count(table):
        return run.stage(table, build()), True
    return run.count(table), False


def fill_dimension(spark: SparkSession, source: DataFrame, spec: DimensionSpec, conv: FlagConvention,
                   run_key: int, scratch: str) -> DataFrame:
    """First load of a dimension: one open version per row, keys 1..n in business-key order."""
    stamped = stamp_version(source, spec, conv, conv.start_key(run_key))
    return assign_surrogate_keys(stamped, list(spec.business_key), spec.surrogate_key, 0, scratch)


# ---------------------------------------------------------------- full reload

def first_load(wh: Warehouse, sources: dict[str, DataFrame], which: str, extract_date,
               conv: FlagConvention = FLUSH_FILL) -> bool:
    """Fill ``DimProducts`` or ``DimCustomers`` from one extract if it is empty, and publish it alone.

    Reads only that dimension's sources.  Returns whether the table was filled.
    """
    d = as_date(extract_date)
    run = _Run(wh, f"{which}-{d.isoformat()}", d)
    snap = Snapshot(sources, d, run.scratch("sources"))
    spec, source = (PRODUCTS, dim_products_source) if which == "DimProducts" else (CUSTOMERS, dim_customers_source)
    build = lambda: fill_dimension(wh.spark, source(snap), spec, conv, key_of_date(d), run.scratch(which))
    _, wrote = load_if_empty(run, which, build)
    run.publish()
    return wrote


class FullReload:
    """Flush and fill the whole star from one extract.

    Steps: suspend key checks, empty the four tables, fill products,
    customers, dates and facts, check keys.  ``stage()`` runs steps 1-6,
    ``check_and_publish()`` step 7 and the publish; ``run()`` both.
    """

    STEPS = ["pETLDropForeignKeyConstraints", "pETLTruncateTables", "pETLFillDimProducts",
             "pETLFillDimCustomers", "pETLFillDimDates", "pETLFillFactOrders", "pETLAddForeignKeyConstraints"]

    def __init__(self, wh: Warehouse, sources: dict[str, DataFrame], extract_date, conv: FlagConvention = FLUSH_FILL,
                 calendar: tuple = (DEFAULT_START, DEFAULT_END), on_error: str = "stop"):
        self.wh, self.conv, self.calendar, self.on_error = wh, conv, calendar, on_error
        d = as_date(extract_date)
        self.run = _Run(wh, f"full-{d.isoformat()}", d)
        self.snap = Snapshot(sources, d, self.run.scratch("sources"))
        self.run_key = key_of_date(d)
        self.results: list[StepResult] = []
        self.published = False

    def _suspend(self):
        return 0, True, "foreign key checks deferred to the end of the load"

    def _truncate(self):
        self.run.staged |= emptied(self.wh)
        return 0, True, "tables emptied; key numbering restarts at 1"

    def _fill_products(self):
        build = lambda: fill_dimension(self.wh.spark, dim_products_source(self.snap), PRODUCTS, self.conv,
                                       self.run_key, self.run.scratch("DimProducts"))
        rows, wrote = load_if_empty(self.run, "DimProducts", build)
        return rows, True, "filled" if wrote else "target has rows; left unchanged"

    def _fill_customers(self):
        build = lambda: fill_dimension(self.wh.spark, dim_customers_source(self.snap), CUSTOMERS, self.conv,
                                       self.run_key, self.run.scratch("DimCustomers"))
        rows, wrote = load_if_empty(self.run, "DimCustomers", build)
        return rows, True, "filled" if wrote else "target has rows; left unchanged"

    def _fill_dates(self):
        cal = fill_dim_dates(self.wh.spark, *self.calendar)
        return self.run.stage("DimDates", cal), True, f"calendar {self.calendar[0]} to {self.calendar[1]}"

    def _fill_facts(self):
        build = lambda: fact_orders_source(self.snap, self.run.read("DimProducts"), self.run.read("DimCustomers"),
                                           self.run.read("DimDates"))
        rows, wrote = load_if_empty(self.run, "FactOrders", build)
        return rows, True, "filled" if wrote else "target has rows; left unchanged"

    def _check_keys(self):
        report = self.run.check_foreign_keys().collect()
        orphans = sum(r.orphan_rows for r in report)
        failed = [r.constraint_name for r in report if not r.passed]
        return orphans, not failed, ("keys valid" if not failed else "orphan keys: " + ", ".join(failed))

    def stage(self) -> list[StepResult]:
        """Run steps 1-6.  Dimensions, calendar and quarantine don't need each other and are written side by side."""
        tables = [None, None, "DimProducts", "DimCustomers", "DimDates", "FactOrders"]
        with ThreadPoolExecutor() as pool:
            self.aside = pool.submit(write_quarantine, self.wh, self.run.run_id, self.snap)
            ahead: list[Future] = []

            def fill_products():
                ahead.extend(pool.submit(f) for f in (self._fill_customers, self._fill_dates))
                return self._fill_products()

            fns = [self._suspend, self._truncate, fill_products, lambda: ahead[0].result(), lambda: ahead[1].result(), self._fill_facts]
            steps = [(n, f, (lambda t=t: self.run.count(t)) if t else None) for n, f, t in zip(self.STEPS, fns, tables)]
            self.results = run_steps(steps, self.on_error)
        return self.results

    def check_and_publish(self) -> list[StepResult]:
        if not (self.results and self.results[-1].status != 1 and self.on_error == "stop"):
            self.results += run_steps([(self.STEPS[6], self._check_keys, None)], self.on_error, first_step=7)
        store_reports(self.run, self.results, self.aside)
        if len(self.results) == len(self.STEPS) and all(r.status == 1 for r in self.results):
            self.run.publish()
            self.published = True
        return self.results

    def execute(self) -> DataFrame:
        self.stage()
        self.check_and_publish()
        return status_frame(self.wh.spark, self.results)


def emptied(wh: Warehouse) -> dict[str, Parts]:
    """The four tables without rows, and without a record of changes and extracts; schemas are kept."""
    return {t: {} for t in [*wh.schemas, *map(extracts_of, wh.schemas), FACT_CHANGES]}


def truncate_warehouse(wh: Warehouse) -> None:
    """Publish the four tables empty, schemas kept; keys then number from 1 again."""
    wh.publish(wh.next_run_id("truncate"), emptied(wh))


# ------------------------------------------------------------ incremental load

@dataclass(frozen=True)
class IncrementalOptions:
    """Choices of an incremental run; the defaults are the correct behaviour.

    ``restamp_history``, ``versions="all"`` and ``merge_on=["OrderID"]``
    reproduce the legacy loader's closing updates, fact lookups and merge.
    ``publish="each"`` publishes every table whose step succeeded (the
    legacy loader commits step by step); ``"all"`` publishes all or none.
    With ``unknown_members="placeholder"``, lines of products and customers that no
    extract has brought load under placeholder members instead of being dropped.
    ``most_missing`` refuses an extract that would close or delete more than that
    share of a table's current rows, as one that landed only in part does.
    """

    restamp_history: bool = False
    versions: str = "latest"
    merge_on: tuple[str, ...] = tuple(FACT_KEY)
    case_insensitive: bool = False
    calendar: tuple = (DEFAULT_START, DEFAULT_END)
    on_error: str = "stop"
    publish: str = "all"
    conv: FlagConvention = INCREMENTAL
    unknown_members: str = "drop"
    most_missing: float | None = None


LEGACY_MODE = IncrementalOptions(restamp_history=True, versions="all", merge_on=("OrderID",),
                                    on_error="continue", publish="each")


def products_spec(opts: IncrementalOptions) -> DimensionSpec:
    return PRODUCTS.ignoring_case("ProductName", "ProductCategoryName") if opts.case_insensitive else PRODUCTS


def customers_spec(opts: IncrementalOptions) -> DimensionSpec:
    return (CUSTOMERS.ignoring_case("CustomerName", "CustomerCity", "CustomerCountry")
            if opts.case_insensitive else CUSTOMERS)


def sync_dimension(run: _Run, snap: Snapshot, which: str, opts: IncrementalOptions, run_key: int,
                   close_absent: bool = True) -> int:
    """Stage the next version of DimProducts or DimCustomers; returns its rows."""
    if which == "DimProducts":
        spec, source, rejected = products_spec(opts), dim_products_source(snap), rejected_products(snap)
    else:
        spec, source, rejected = customers_spec(opts), dim_customers_source(snap), rejected_customers(snap)
    prior = run.wh.read(which)
    check_flag_type(prior, spec, opts.conv)
    nxt = scd2_sync(prior, source, spec, opts.conv, run_key, rejected, opts.restamp_history, close_absent,
                    run.scratch(which), opts.unknown_members == "placeholder")
    return run.stage(which, nxt)


def add_placeholders(run: _Run, snap: Snapshot, run_key: int, conv: FlagConvention = INCREMENTAL) -> int:
    """Add an open dimension row for every unknown product and customer whose lines could load; returns how many.

    All attributes but the key are null.  The rows are one more part of the staged dimension, which isn't written again.
    """
    dims = {t: run.read(t) for t in ("DimProducts", "DimCustomers", "DimDates")}
    added = 0
    for spec, ids in zip((PRODUCTS, CUSTOMERS), unknown_members(snap, *dims.values())):
        dim = dims[spec.name]
        members = ids.select(*spec.business_key, *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in spec.tracked])
        stamped = stamp_version(members, spec, conv, run_key)
        keyed = assign_surrogate_keys(stamped, list(spec.business_key), spec.surrogate_key, max_key(dim, spec.surrogate_key),
                                      run.scratch(f"{spec.name}-placeholders"))
        path = run.wh.stage_path(run.run_id, f"{spec.name}-placeholders")
        rows = write_counted(keyed.select(*spec.columns), path)
        if rows:
            run.staged[spec.name] = run.parts(spec.name) | {f"placeholders-{run.run_id}": Part(path, rows)}
        added += rows
    return added


def rebuild_calendar(run: _Run, calendar: tuple) -> int:
    """Stage a new calendar unless a date key of the loaded facts would vanish."""
    spark = run.spark
    cal = fill_dim_dates(spark, *calendar)
    rows = run.stage("DimDates", cal)
    facts = run.wh.read("FactOrders").select("OrderDateKey").where(F.col("OrderDateKey").isNotNull())
    missing = facts.join(run.read("DimDates").select(F.col("DateKey").alias("OrderDateKey")),
                         "OrderDateKey", "left_anti")
    lost = missing.count()
    if lost:
        run.staged.pop("DimDates")
        raise StepFailed(f"{lost} fact rows use dates outside {calendar[0]}..{calendar[1]}; calendar kept",
                         rows=run.wh.count("DimDates"))
    return rows


class IncrementalLoad:
    """One incremental run: sync both dimensions, rebuild dates, merge the facts.

    ``run_date`` (default: the extract date) is read once and used by every
    step.  Works on an empty warehouse, where every row becomes a first
    version and every fact line an insert.
    """

    STEPS = ["pETLSyncDimProducts", "pETLSyncDimCustomers", "pETLFillDimDates", "pETLSyncFactOrders"]

    def __init__(self, wh: Warehouse, sources: dict[str, DataFrame], extract_date, run_date=None,
                 options: IncrementalOptions = IncrementalOptions()):
        self.wh, self.opts = wh, options
        d = as_date(extract_date)
        self.run = _Run(wh, f"inc-{d.isoformat()}", d)
        self.snap = Snapshot(sources, d, self.run.scratch("sources"))
        self.run_key = key_of_date(parse_date(run_date) if run_date is not None else d)
        self.results: list[StepResult] = []
        self.merge: FactMerge | None = None
        self.missing: list[tuple[str, int, int]] = []
        self.published_tables: list[str] = []

    def _products(self):
        return sync_dimension(self.run, self.snap, "DimProducts", self.opts, self.run_key), True, "synced"

    def _customers(self):
        return sync_dimension(self.run, self.snap, "DimCustomers", self.opts, self.run_key), True, "synced"

    def _dates(self):
        return rebuild_calendar(self.run, self.opts.calendar), True, "calendar rebuilt"

    def fact_source(self) -> DataFrame:
        return fact_orders_source(self.snap, self.run.read("DimProducts"), self.run.read("DimCustomers"),
                                  self.run.read("DimDates"), self.opts.versions)

    def _facts(self):
        added = ""
        if self.opts.unknown_members == "placeholder":
            added = f", placeholder members {add_placeholders(self.run, self.snap, self.run_key, self.opts.conv)}"
        on = list(self.opts.merge_on)
        if on != FACT_KEY:
            return self._facts_on(on)
        self.merge = merge_facts(self.run, self.fact_source(), self.run_key, self._refuse_incomplete)
        self.run.require_foreign_keys()
        return self.run.count("FactOrders"), True, ", ".join(f"{k} {n}" for k, n in self.merge.counts.items()) + added

    def _facts_on(self, on: list[str]):
        """The merge on other columns than the fact key, which rewrites the whole table."""
        target, source = self.wh.read("FactOrders"), self.fact_source()
        conflicts = merge_conflicts(target, source, on).count()
        if conflicts:
            raise StepFailed(f"MERGE failed: {conflicts} order numbers match several source rows", self.wh.count("FactOrders"))
        rows = self.run.stage("FactOrders", merged_table(merge_actions(target, source, on, check_conflicts=False), FACT_COLUMNS))
        self.run.require_foreign_keys()
        return rows, True, "merged"

    def _refuse_incomplete(self, changes: DataFrame) -> None:
        """Fail if the run would close or delete more of a table than ``most_missing`` allows."""
        if self.opts.most_missing is None:
            return
        for spec in (PRODUCTS, CUSTOMERS):
            keys, flag = list(spec.business_key), F.col(spec.flag_col) == F.lit(self.opts.conv.current)
            before, after = self.wh.read(spec.name).where(flag), self.run.read(spec.name).where(flag)
            self.missing.append((spec.name, before.count(), before.join(after, keys, "left_anti").count()))
        product = self.run.read("DimProducts").select("ProductKey", "ProductID")
        lines = changes.join(product, "ProductKey")
        replaced = lines.where(F.col("action") == INSERT)
        gone = lines.where(F.col("action") == DELETE).join(replaced, ["OrderID", "ProductID"], "left_anti").count()
        self.missing.append(("FactOrders", self.wh.count("FactOrders"), gone))
        refused = [f"{t} loses {n} of {held} rows" for t, held, n in self.missing if n > self.opts.most_missing * held]
        if refused:
            raise StepFailed("extract looks incomplete: " + ", ".join(refused), self.wh.count("FactOrders"))

    def actions(self) -> DataFrame:
        """Every fact key of the merge with its action and resulting values (those before, for a delete)."""
        gone = F.col("action") == DELETE
        values = [c for c in FACT_COLUMNS if c not in FACT_KEY]
        changed = self.merge.changes.select(*FACT_KEY, *[F.when(gone, F.col(f"{c}Before")).otherwise(F.col(f"{c}After")).alias(c) for c in values], "action")
        kept = self.run.read("FactOrders").join(changed.where(~gone), FACT_KEY, "left_anti").withColumn("action", F.lit(UNCHANGED))
        return changed.unionByName(kept)

    def execute(self, stop_before: int | None = None) -> DataFrame:
        """Run the steps (all, or those before ``stop_before``) and publish.

        Both dimensions, the calendar and the quarantine don't need each other and are written side by
        side.  A run cut short with ``stop_before`` publishes nothing, like a run that stopped part-way.
        """
        tables = ["DimProducts", "DimCustomers", "DimDates", "FactOrders"]
        with ThreadPoolExecutor() as pool:
            aside = pool.submit(write_quarantine, self.wh, self.run.run_id, self.snap)
            ahead = [pool.submit(f) for f in (self._products, self._customers, self._dates)]
            fns = [*[f.result for f in ahead], self._facts]
            steps = [(n, f, (lambda t=t: self.wh.count(t))) for n, f, t in zip(self.STEPS, fns, tables)]
            self.results = run_steps(steps[: None if stop_before is None else stop_before - 1], self.opts.on_error)
        if stop_before is None:
            store_reports(self.run, self.results, aside)
            ok = [r.status == 1 for r in self.results]
            if self.opts.publish == "each":
                self.published_tables = [t for t, good in zip(tables, ok) if good]
            elif all(ok) and len(ok) == len(tables):
                self.published_tables = tables
            if self.published_tables:
                self.run.publish([*self.published_tables, *([FACT_CHANGES] if "FactOrders" in self.published_tables else [])])
        return status_frame(self.wh.spark, self.results)


def refresh_facts(wh: Warehouse, sources: dict[str, DataFrame], extract_date, unknown: str = "drop",
                  calendar: tuple = (DEFAULT_START, DEFAULT_END)) -> tuple[_Run, FactMerge]:
    """Merge one extract's facts against the dimensions as they are loaded, and publish.

    ``unknown="placeholder"`` adds placeholder members first (see ``add_placeholders``).  The calendar is filled
    if it is empty.
    """
    d = as_date(extract_date)
    run = _Run(wh, f"facts-{d.isoformat()}")
    snap = Snapshot(sources, d, run.scratch("sources"))
    wh.write_side_table(run.run_id, "QuarantinedLines", quarantined_lines(snap))
    load_if_empty(run, "DimDates", lambda: fill_dim_dates(wh.spark, *calendar))
    if unknown == "placeholder":
        add_placeholders(run, snap, key_of_date(d))
    source = fact_orders_source(snap, *[run.read(t) for t in ("DimProducts", "DimCustomers", "DimDates")])
    merge = merge_facts(run, source, key_of_date(d))
    run.require_foreign_keys()
    run.publish()
    return run, merge


# -------------------------------------------------------------------- replays

def extracts_through(sources: dict[str, DataFrame], through) -> list[dt.date]:
    """Extract dates of the source up to and including ``through``, ascending."""
    dates = extract_dates(sources["product_extracts"])
    limit = as_date(through) if through is not None else None
    return [d for d in dates if limit is None or d <= limit]


def replay_loads(wh: Warehouse, sources: dict[str, DataFrame], through,
                 options: IncrementalOptions = IncrementalOptions()) -> list[tuple[dt.date, list[StepResult]]]:
    """Run the incremental load for every extract up to ``through``, in date order."""
    history = []
    for d in extracts_through(sources, through):
        load = IncrementalLoad(wh, sources, d, options=options)
        load.execute()
        history.append((d, load.results))
        if options.publish == "all" and not all(r.status == 1 for r in load.results):
            raise RuntimeError(f"incremental load of {d} failed: {[(r.name, r.message) for r in load.results]}")
    return history


def replay_dimension(wh: Warehouse, sources: dict[str, DataFrame], which: str, through,
                     options: IncrementalOptions = IncrementalOptions(), close_absent: bool = True) -> DataFrame:
    """Build one dimension's history by syncing every extract up to ``through``."""
    for d in extracts_through(sources, through):
        run = _Run(wh, f"{which}-{d.isoformat()}", d)
        sync_dimension(run, Snapshot(sources, d, run.scratch("sources")), which, options, key_of_date(d),
                       close_absent)
        run.publish([which])
    return wh.read(which)


def previous_extract(sources: dict[str, DataFrame], extract_date) -> dt.date | None:
    earlier = [d for d in extract_dates(sources["product_extracts"]) if d < as_date(extract_date)]
    return earlier[-1] if earlier else None


def open_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir)

