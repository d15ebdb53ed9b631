"""Type-2 slowly changing dimensions.

A dimension row is one version of a business key: its tracked values, a
surrogate key, a half-open validity ``[StartDate, EndDate)`` and a current
flag.  ``scd2_sync`` brings a dimension in step with one full source
snapshot in a single pass:

=============  ===============  =========================================
key in source  has current row  result
=============  ===============  =========================================
yes            yes, equal       nothing
yes            yes, different   current row closed, new version added
yes            no               new version (new or returning key)
no             yes              current row closed (vanished)
rejected       any              untouched
=============  ===============  =========================================

With ``keep_placeholders``, a current row whose tracked columns are all null was added for facts
that came before their member.  It stays open until its key is in a source; then it takes the
source's values in place, keeping its surrogate key and start date.

Only current rows take part in the join, so history that grows run after
run passes through without a shuffle.  Closed rows never change unless
``restamp_history`` reproduces the legacy loader's behaviour of overwriting the
end date of every version of a touched key.

The three-statement form of the same sync (close changed, insert, close
deleted, each a set difference) is kept as ``scd2_expire_changed``,
``scd2_insert_versions`` and ``scd2_expire_deleted``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import normalized_text
from starload.operators.keys import assign_surrogate_keys, max_key, positions
from starload.runtime import new_folder, packed
from starload.specs import DimensionSpec, FlagConvention

UNCHANGED, CHANGED, NEW, VANISHED, REJECTED, COMPLETED = "unchanged", "changed", "new", "vanished", "rejected", "completed"


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def tracked_equal(spec: DimensionSpec, left: dict[str, Column], right: dict[str, Column]) -> Column:
    """Null-safe equality of the tracked columns; some text may ignore case and trailing blanks."""
    terms = []
    for c in spec.tracked:
        a, b = left[c], right[c]
        if c in spec.case_insensitive:
            a, b = normalized_text(a), normalized_text(b)
        terms.append(a.eqNullSafe(b))
    return _all(terms)


def stamp_version(df: DataFrame, spec: DimensionSpec, conv: FlagConvention, start_key: int) -> DataFrame:
    """Add an open validity: ``StartDate`` = ``start_key``, null ``EndDate``, current flag."""
    return df.withColumns({
        spec.start_col: F.lit(start_key).cast("int"),
        spec.end_col: F.lit(None).cast("int"),
        spec.flag_col: F.lit(conv.current).cast(conv.flag_type),
    })


def filter_current(dim: DataFrame, spec: DimensionSpec, conv: FlagConvention) -> DataFrame:
    """The current version of each business key."""
    return dim.where(F.col(spec.flag_col) == F.lit(conv.current).cast(conv.flag_type))


def filter_closed(dim: DataFrame, spec: DimensionSpec, conv: FlagConvention) -> DataFrame:
    flag = F.col(spec.flag_col)
    return dim.where(flag.isNull() | (flag != F.lit(conv.current).cast(conv.flag_type)))


def check_flag_type(dim: DataFrame, spec: DimensionSpec, conv: FlagConvention) -> None:
    """Refuse a dimension stored with the other flag convention."""
    have = dim.schema[spec.flag_col].dataType
    if have != conv.flag_type:
        raise TypeError(
            f"{spec.name}.{spec.flag_col} is {have.simpleString()} but the load uses "
            f"{conv.flag_type.simpleString()} flags; one warehouse keeps one convention")


def is_placeholder(spec: DimensionSpec) -> Column:
    """Whether a dimension row stands in for a member of which only the key is known."""
    return _all([F.col(c).isNull() for c in spec.tracked])


def classify(
    dim: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    conv: FlagConvention,
    rejected: DataFrame | None = None,
    keep_placeholders: bool = False,
) -> DataFrame:
    """Current rows full-outer-joined with the source snapshot, with an ``_action``.

    The source must hold one row per business key.  ``rejected`` lists
    business keys to leave untouched.  Source values come as ``_s_<column>``.
    """
    keys = list(spec.business_key)
    src = source.select(
        *keys, *[F.col(c).alias(f"_s_{c}") for c in spec.tracked],
        F.lit(True).alias("_in_s"), F.lit(None).cast("boolean").alias("_rejected"))
    if rejected is not None:
        rej = rejected.select(*keys).where(_all([F.col(k).isNotNull() for k in keys])).distinct()
        src = src.unionByName(rej.withColumn("_rejected", F.lit(True)), allowMissingColumns=True)
    cur = filter_current(dim, spec, conv).withColumn("_in_c", F.lit(True))
    j = cur.join(src, keys, "full_outer")
    same = tracked_equal(spec, {c: F.col(c) for c in spec.tracked}, {c: F.col(f"_s_{c}") for c in spec.tracked})
    in_c, in_s = F.col("_in_c").isNotNull(), F.col("_in_s").isNotNull()
    placeholder = in_c & is_placeholder(spec) if keep_placeholders else F.lit(False)
    action = (
        F.when(F.col("_rejected").isNotNull(), F.lit(REJECTED))
        .when(placeholder, F.when(in_s & ~same, F.lit(COMPLETED)).otherwise(F.lit(UNCHANGED)))
        .when(in_c & in_s & same, F.lit(UNCHANGED))
        .when(in_c & in_s, F.lit(CHANGED))
        .when(in_s, F.lit(NEW))
        .otherwise(F.lit(VANISHED))
    )
    return j.withColumn("_action", action)


def scd2_sync(
    dim: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    conv: FlagConvention,
    run_key: int,
    rejected: DataFrame | None = None,
    restamp_history: bool = False,
    close_absent: bool = True,
    scratch: str | None = None,
    keep_placeholders: bool = False,
) -> DataFrame:
    """The next version of a type-2 dimension after syncing one source snapshot.

    ``run_key`` is the run date as ``yyyyMMdd``: the end date of closed rows
    and the start date of new versions.  New versions get surrogate keys
    after the largest existing key, in business-key order.  With
    ``close_absent=False`` (partial micro-batches) keys missing from the
    source stay open.  Syncing the same snapshot again changes nothing.
    """
    check_flag_type(dim, spec, conv)
    scratch = scratch or new_folder(dim.sparkSession, "scd2")
    keys = list(spec.business_key)
    closing = [CHANGED, VANISHED] if close_absent else [CHANGED]

    # The join feeds both the closed rows and the new versions; written once,
    # it is shuffled once.
    j = classify(dim, source, spec, conv, rejected, keep_placeholders)
    packed(j).parquet(f"{scratch}/classified")
    j = dim.sparkSession.read.parquet(f"{scratch}/classified")
    action = F.col("_action")

    closes = action.isin(closing)
    current_after = j.where(F.col("_in_c").isNotNull()).select(
        spec.surrogate_key, *keys,
        *[F.when(action == COMPLETED, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in spec.tracked], spec.start_col,
        F.when(closes, F.lit(run_key)).otherwise(F.col(spec.end_col)).cast("int").alias(spec.end_col),
        F.when(closes, F.lit(conv.closed)).otherwise(F.col(spec.flag_col)).cast(conv.flag_type).alias(spec.flag_col),
    )

    start = max_key(dim, spec.surrogate_key)
    fresh = stamp_version(
        j.where(action.isin(CHANGED, NEW)).select(*keys, *[F.col(f"_s_{c}").alias(c) for c in spec.tracked]),
        spec, conv, conv.start_key(run_key))
    fresh = assign_surrogate_keys(fresh, keys, spec.surrogate_key, start, f"{scratch}/new_versions")

    history = filter_closed(dim, spec, conv)
    if restamp_history:
        touched = j.where(action.isin(CHANGED, NEW, VANISHED) if close_absent else action.isin(CHANGED, NEW))
        history = restamp(history, touched.select(*keys), spec, run_key)

    cols = spec.columns
    return history.select(*cols).unionByName(current_after.select(*cols)).unionByName(fresh.select(*cols))


def revise_history(
    dim: DataFrame,
    states: DataFrame,
    spec: DimensionSpec,
    conv: FlagConvention,
    start_key: int,
    scratch: str | None = None,
) -> DataFrame:
    """The dimension after its members' values from ``start_key`` on are replaced for a while.

    ``states`` has one row per business key: the tracked columns, ``_exists`` (false: the key has no valid
    version in that time) and ``_until``, the date key at which the stored history goes on (null: never).  Stored
    versions are cut at both ends of that time, and touching versions with equal values become
    one.  A version keeps its surrogate key, also if its start moves; new ones get keys after the largest
    one, in order of business key and start.  Keys whose values don't differ are left alone, so
    doing it again changes nothing.
    """
    keys, last = list(spec.business_key), F.lit(99999999)  # an open end, for comparing
    scratch = scratch or new_folder(dim.sparkSession, "revised")
    start, end = F.col(spec.start_col), F.coalesce(F.col(spec.end_col), last)
    now = dim.where((start <= start_key) & (end > start_key))
    said = states.select(*keys, F.col("_exists").alias("_new"), F.coalesce("_until", last).alias("_until"), *[F.col(c).alias(f"_s_{c}") for c in spec.tracked])
    had = now.select(*keys, F.lit(True).alias("_old"), *spec.tracked)
    same = tracked_equal(spec, {c: F.col(c) for c in spec.tracked}, {c: F.col(f"_s_{c}") for c in spec.tracked})
    existed = F.col("_old").isNotNull()
    differs = said.join(had, keys, "left").where((existed != F.col("_new")) | (existed & F.col("_new") & ~same))
    packed(differs.select(*said.columns)).parquet(f"{scratch}/differing")
    differs = dim.sparkSession.read.schema(said.schema).parquet(f"{scratch}/differing")

    touched = dim.join(differs.select(*keys, "_until"), keys)
    piece = lambda begin, stop, key: [*keys, *spec.tracked, begin.alias("_from"), stop.alias("_to"), key.alias("_key")]
    surrogate = F.col(spec.surrogate_key)
    before = touched.where(start < start_key).select(*piece(start, F.least(end, F.lit(start_key)), surrogate))
    # A version cut in two keeps its key on the earlier piece.
    after = touched.where(end > F.col("_until")).select(*piece(F.greatest(start, F.col("_until")), end, F.when((start >= start_key), surrogate)))
    instead = differs.where("_new").select(*keys, *[F.col(f"_s_{c}").alias(c) for c in spec.tracked], F.lit(start_key).alias("_from"),
                                           F.col("_until").alias("_to"), F.lit(None).cast("long").alias("_key"))
    by_key = Window.partitionBy(*keys).orderBy("_from")  # a member's versions: one per extract at most
    pieces = before.unionByName(after).unionByName(instead).withColumns({f"_p_{c}": F.lag(c).over(by_key) for c in [*spec.tracked, "_to"]})
    goes_on = F.coalesce(F.col("_p__to") == F.col("_from"), F.lit(False)) & tracked_equal(
        spec, {c: F.col(c) for c in spec.tracked}, {c: F.col(f"_p_{c}") for c in spec.tracked})
    runs = pieces.withColumn("_run", F.sum(F.when(goes_on, 0).otherwise(1)).over(by_key))
    versions = runs.groupBy(*keys, "_run").agg(
        *[F.min_by(c, "_from").alias(c) for c in spec.tracked], F.min("_from").alias(spec.start_col), F.max("_to").alias("_to"),
        F.min_by("_key", F.when(F.col("_key").isNotNull(), F.col("_from"))).alias(spec.surrogate_key))
    open_end = F.col("_to") == last
    versions = versions.withColumns({
        spec.end_col: F.when(~open_end, F.col("_to")).cast("int"),
        spec.flag_col: F.when(open_end, F.lit(conv.current)).otherwise(F.lit(conv.closed)).cast(conv.flag_type),
    }).select(*spec.columns)
    packed(versions).parquet(f"{scratch}/versions")
    versions = dim.sparkSession.read.schema(versions.schema).parquet(f"{scratch}/versions")
    fresh = assign_surrogate_keys(versions.where(surrogate.isNull()).drop(spec.surrogate_key), [*keys, spec.start_col], spec.surrogate_key,
                                  max_key(dim, spec.surrogate_key), f"{scratch}/new_versions")
    untouched = dim.join(differs.select(*keys), keys, "left_anti").select(*spec.columns)
    return untouched.unionByName(versions.where(surrogate.isNotNull())).unionByName(fresh.select(*spec.columns))


def restamp(history: DataFrame, touched_keys: DataFrame, spec: DimensionSpec, run_key: int) -> DataFrame:
    """Set ``EndDate`` to the run key on closed rows of the touched business keys."""
    keys = list(spec.business_key)
    hit = touched_keys.distinct().withColumn("_hit", F.lit(True))
    marked = history.join(hit, keys, "left")
    return marked.withColumn(
        spec.end_col,
        F.when(F.col("_hit").isNotNull(), F.lit(run_key)).otherwise(F.col(spec.end_col)).cast("int"),
    ).drop("_hit")


# --------------------------------------------------------------------------
# The sync as three set-difference statements, in sequence.


def except_new_or_changed(source: DataFrame, current: DataFrame, cols: list[str]) -> DataFrame:
    """Source rows equal to no current row (set difference; nulls equal, no repeats)."""
    return source.select(*cols).subtract(current.select(*cols))


def except_deleted(current: DataFrame, source: DataFrame, cols: list[str]) -> DataFrame:
    """Current rows that no longer appear unchanged in the source."""
    return current.select(*cols).subtract(source.select(*cols))


def semi_join_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``key IN (keys)``: rows whose key is in the set; a null key never matches."""
    return df.join(keys.select(*on), on, "left_semi")


def update_where_in(
    df: DataFrame, keys: DataFrame, on: list[str], assignments: dict[str, Column]
) -> DataFrame:
    """Set columns on every row whose key is in ``keys``; repeated keys act once."""
    hit = keys.select(*on).where(_all([F.col(k).isNotNull() for k in on])).distinct().withColumn("_hit", F.lit(True))
    marked = df.join(hit, on, "left")
    is_hit = F.col("_hit").isNotNull()
    out = marked.withColumns({
        c: F.when(is_hit, v).otherwise(F.col(c)).cast(df.schema[c].dataType) for c, v in assignments.items()
    })
    return out.select(*df.columns)


def _closing_assignments(spec: DimensionSpec, conv: FlagConvention, run_key: int) -> dict[str, Column]:
    return {spec.end_col: F.lit(run_key), spec.flag_col: F.lit(conv.closed)}


def _close_current_of(dim: DataFrame, keys_df: DataFrame, spec: DimensionSpec, conv: FlagConvention,
                      run_key: int, restamp_history: bool) -> DataFrame:
    """Close current rows of the keys (all their rows with ``restamp_history``)."""
    keys = list(spec.business_key)
    if restamp_history:
        return update_where_in(dim, keys_df, keys, _closing_assignments(spec, conv, run_key))
    cur = filter_current(dim, spec, conv)
    closed = filter_closed(dim, spec, conv)
    return closed.unionByName(update_where_in(cur, keys_df, keys, _closing_assignments(spec, conv, run_key)))


def scd2_expire_changed(dim: DataFrame, source: DataFrame, spec: DimensionSpec, conv: FlagConvention,
                        run_key: int, restamp_history: bool = False) -> DataFrame:
    """Step 1: close the current row of each key whose source values changed.

    The whole table after the step.
    """
    cols = spec.source_columns
    changed = except_new_or_changed(source, filter_current(dim, spec, conv), cols)
    with_current = semi_join_keys(changed, filter_current(dim, spec, conv), list(spec.business_key))
    return _close_current_of(dim, with_current, spec, conv, run_key, restamp_history)


def scd2_insert_versions(dim: DataFrame, source: DataFrame, spec: DimensionSpec, conv: FlagConvention,
                         run_key: int, scratch: str | None = None) -> DataFrame:
    """Step 2: an open version for each source row equal to no current row.

    The whole table after the step; new keys continue after the largest one.
    """
    keys = list(spec.business_key)
    added = except_new_or_changed(source, filter_current(dim, spec, conv), spec.source_columns)
    rows = semi_join_keys(source.select(*spec.source_columns), added, keys)
    fresh = stamp_version(rows, spec, conv, conv.start_key(run_key))
    fresh = assign_surrogate_keys(fresh, keys, spec.surrogate_key, max_key(dim, spec.surrogate_key), scratch)
    return dim.select(*spec.columns).unionByName(fresh.select(*spec.columns))


def scd2_expire_deleted(dim: DataFrame, source: DataFrame, spec: DimensionSpec, conv: FlagConvention,
                        run_key: int, rejected: DataFrame | None = None,
                        restamp_history: bool = False) -> DataFrame:
    """Step 3: close current rows whose key left the source; nothing is removed.

    Keys in ``rejected`` are not treated as absent.  The whole table after the step.
    """
    keys = list(spec.business_key)
    gone = except_deleted(filter_current(dim, spec, conv), source, spec.source_columns)
    if rejected is not None:
        gone = gone.join(rejected.select(*keys), keys, "left_anti")
    return _close_current_of(dim, gone.select(*keys), spec, conv, run_key, restamp_history)


def list_versions(dim: DataFrame, spec: DimensionSpec, scratch: str | None = None) -> DataFrame:
    """All rows by business key, versions together oldest first, with ``position`` 1..n."""
    return positions(dim, [*spec.business_key, spec.surrogate_key], "position", scratch)
