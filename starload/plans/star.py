"""The order star: products, customers, calendar and order-line facts.

This module configures the generic operators for the order-entry source:
which columns form each dimension, how they are cut and cast, and how an
order line finds its warehouse keys.

Join order of the fact build: order headers are keyed first (a semi join to
the calendar, then the customer lookup), so lines outside the calendar drop
before the larger line-level joins.  Dimension lookups are plain joins:
adaptive execution broadcasts a lookup when its measured size is small and
splits skewed partitions (one product on a tenth of the lines, one customer
on a twentieth of the orders) when it is not.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import cast_decimal, cast_int, cast_text, date_key, fits_decimal, round_half_away
from starload.operators.keys import key_versions, lookup_key_at, lookup_surrogate_key, with_unknown_key
from starload.runtime import written
from starload.sources.extracts import (
    ROWS,
    VARIANTS,
    any_null,
    at_extract,
    key_profile,
    key_text,
    loadable_rows_by_extract,
    stored_key_profile,
)
from starload.sources.schemas import BUSINESS_KEYS, FACT_ORDERS_SCHEMA
from starload.specs import DimensionSpec, ForeignKey

PRODUCTS = DimensionSpec(
    name="DimProducts",
    business_key=("ProductID",),
    tracked=("ProductName", "ProductCategoryID", "ProductCategoryName"),
    surrogate_key="ProductKey",
)
CUSTOMERS = DimensionSpec(
    name="DimCustomers",
    business_key=("CustomerID",),
    tracked=("CustomerName", "CustomerCity", "CustomerCountry"),
    surrogate_key="CustomerKey",
)

FOREIGN_KEYS = [
    ForeignKey("fkFactOrdersToDimProducts", "FactOrders", "ProductKey", "DimProducts", "ProductKey"),
    ForeignKey("fkFactOrdersToDimCustomers", "FactOrders", "CustomerKey", "DimCustomers", "CustomerKey"),
    ForeignKey("fkFactOrdersToDimDates", "FactOrders", "OrderDateKey", "DimDates", "DateKey"),
]

FACT_KEY = ["OrderID", "ProductKey"]
FACT_COLUMNS = [f.name for f in FACT_ORDERS_SCHEMA.fields]

# Text columns of the warehouse hold at most this many characters.
TEXT_LENGTH = 100
# Price bounds of the fact's decimal(10,2) measure.
PRICE_PRECISION, PRICE_SCALE = 10, 2

# Why the fact build leaves a distinct order line out, in the order checked.
DROP_REASONS = [
    "conflicting_line", "no_header", "conflicting_header", "null_product", "unknown_product",
    "null_customer", "unknown_customer", "null_order_date", "outside_calendar", "price_overflow", "loaded",
]


@dataclass
class Snapshot:
    """The five source tables of one extract date, with each table's key profile.

    The key profile (distinct rows per business key, see ``key_profile``)
    feeds the loadable rows, the rejected keys and the quarantine report.
    With ``scratch`` set, the profile of repeated keys is written there once,
    so a load run profiles every source table a single time.
    """

    sources: dict[str, DataFrame]
    extract_date: dt.date
    scratch: str | None = None
    _profiles: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _locks: dict[str, threading.Lock] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        return at_extract(self.sources[name], self.extract_date)

    def profile(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, threading.Lock()):  # steps of a load run side by side
            if name not in self._profiles:
                rows, keys = self.table(name), BUSINESS_KEYS[name]
                self._profiles[name] = (key_profile(rows, keys) if self.scratch is None else
                                        stored_key_profile(rows, keys, f"{self.scratch}/profile_{name}"))
            return self._profiles[name]

    def loadable(self, name: str) -> DataFrame:
        """Distinct rows whose non-null key carries one distinct row."""
        keys = BUSINESS_KEYS[name]
        cols = [c for c in self.sources[name].columns if c != "extract_date"]
        return self.profile(name).where(~any_null(keys) & (F.col(VARIANTS) == 1)).select(*cols)

    def rejected(self, name: str) -> DataFrame:
        """Non-null keys with two or more distinct rows."""
        keys = BUSINESS_KEYS[name]
        return self.profile(name).where(~any_null(keys) & (F.col(VARIANTS) > 1)).select(*keys)

    def quarantine_report(self) -> DataFrame:
        """Rejected keys of every source table: reason, key text and rows."""
        parts = []
        for name in self.sources:
            keys = BUSINESS_KEYS[name]
            null_key = any_null(keys)
            tagged = self.profile(name).where(null_key | (F.col(VARIANTS) > 1)).select(
                F.lit(name).alias("table_name"),
                F.lit(self.extract_date).alias("extract_date"),
                F.when(null_key, F.lit(None).cast("string")).otherwise(key_text(keys)).alias("business_key"),
                F.when(null_key, F.lit("null_key")).otherwise(F.lit("conflicting_key")).alias("reason"),
                F.col(ROWS).alias("rows"))
            parts.append(tagged.groupBy("table_name", "extract_date", "business_key", "reason")
                         .agg(F.sum("rows").cast("bigint").alias("rows")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# ------------------------------------------------------------------ dimensions

def dim_products_source(snap: Snapshot) -> DataFrame:
    """Each loadable product with its category name, names cut to 100 characters.

    Products and categories with a null or conflicting key are rejected;
    products without a remaining category drop out (inner join).
    """
    return _products_view(snap.loadable("product_extracts"), snap.loadable("category_extracts"))


def _products_view(products: DataFrame, categories: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    joined = products.join(categories.select(*by, "category_id", "category_name"), [*by, "category_id"], "inner")
    return joined.select(
        *by,
        F.col("product_id").alias("ProductID"),
        cast_text("product_name", TEXT_LENGTH).alias("ProductName"),
        F.col("category_id").alias("ProductCategoryID"),
        cast_text("category_name", TEXT_LENGTH).alias("ProductCategoryName"),
    )


def rejected_products(snap: Snapshot) -> DataFrame:
    """Product ids with conflicting rows in the extract: left untouched by a sync."""
    return snap.rejected("product_extracts").select(
        F.col("product_id").alias("ProductID"))


def dim_customers_source(snap: Snapshot) -> DataFrame:
    """Each loadable customer, name, city and country cut to 100 characters."""
    return _customers_view(snap.loadable("customer_extracts"))


def _customers_view(customers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return customers.select(
        *by,
        F.col("customer_id").alias("CustomerID"),
        cast_text("company_name", TEXT_LENGTH).alias("CustomerName"),
        cast_text("city", TEXT_LENGTH).alias("CustomerCity"),
        cast_text("country", TEXT_LENGTH).alias("CustomerCountry"),
    )


def dim_sources_by_extract(sources: dict[str, DataFrame], which: str) -> DataFrame:
    """A dimension's source view at every extract in one plan, ``extract_date`` first.

    ``which`` is ``"products"`` or ``"customers"``.  The same rules as the
    one-extract views, applied per extract (profiles group by extract date).
    """
    by = ("extract_date",)
    if which == "products":
        return _products_view(loadable_rows_by_extract(sources["product_extracts"], ("product_id",)),
                              loadable_rows_by_extract(sources["category_extracts"], ("category_id",)), by)
    if which == "customers":
        return _customers_view(loadable_rows_by_extract(sources["customer_extracts"], ("customer_id",)), by)
    raise ValueError(f"which must be 'products' or 'customers', not {which!r}")


def rejected_customers(snap: Snapshot) -> DataFrame:
    return snap.rejected("customer_extracts").select(
        F.col("customer_id").alias("CustomerID"))


# ----------------------------------------------------------------------- facts

def priced(df: DataFrame) -> DataFrame:
    """Add ``_price`` (rounded half away from zero) and ``_fits`` (fits decimal(10,2))."""
    rounded = round_half_away("unit_price", PRICE_SCALE)
    return df.withColumn("_price", rounded).withColumn("_fits", fits_decimal(rounded, PRICE_PRECISION, PRICE_SCALE))


def headers_in_calendar(snap: Snapshot, dim_dates: DataFrame) -> DataFrame:
    """Loadable order headers with ``OrderDateKey``, inside the calendar."""
    headers = snap.loadable("order_headers")
    dated = headers.select("order_id", "customer_id", date_key("order_date").alias("OrderDateKey"))
    return dated.join(dim_dates.select(F.col("DateKey").alias("OrderDateKey")), "OrderDateKey", "left_semi")


def unknown_members(snap: Snapshot, dim_products: DataFrame, dim_customers: DataFrame, dim_dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Product and customer ids that no dimension row has, though nothing else keeps their order lines from loading."""
    headers = headers_in_calendar(snap, dim_dates).where(F.col("customer_id").isNotNull())
    lines = loadable_lines(snap)
    # Unknown members are few as a rule: once written, they are joined without moving the other side.
    unknown = lambda rows, dim, spec, key: written(with_unknown_key(rows.select("order_id", key), dim, spec, key), "unknown-members")
    products = unknown(lines, dim_products, PRODUCTS, "product_id").join(headers.select("order_id"), "order_id")
    customers = unknown(headers, dim_customers, CUSTOMERS, "customer_id").join(lines.select("order_id"), "order_id")
    return (products.select(F.col("product_id").alias("ProductID")).distinct(),
            customers.select(F.col("customer_id").alias("CustomerID")).distinct())


def keyed_headers(snap: Snapshot, dim_customers: DataFrame, dim_dates: DataFrame, versions: str) -> DataFrame:
    """Loadable order headers with ``OrderDateKey`` in the calendar and a ``CustomerKey``."""
    in_calendar = headers_in_calendar(snap, dim_dates)
    if versions == "order_date":
        return lookup_key_at(in_calendar, dim_customers, CUSTOMERS, "customer_id", "OrderDateKey")
    return lookup_surrogate_key(in_calendar, dim_customers, CUSTOMERS, ["customer_id"], versions)


def loadable_lines(snap: Snapshot) -> DataFrame:
    """Distinct order lines whose (order, product) carries one row and whose price fits, with measures in the fact types."""
    lines = priced(snap.loadable("order_details")).where(F.col("_fits"))
    return lines.select(
        "order_id", "product_id",
        cast_decimal("_price", PRICE_PRECISION, PRICE_SCALE).alias("ActualOrderUnitPrice"),
        cast_int("quantity").alias("ActualOrderQuantity"))


def fact_orders_source(
    snap: Snapshot,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    dim_dates: DataFrame,
    versions: str = "latest",
) -> DataFrame:
    """Order lines with warehouse keys and measures cast to the fact types.

    ``versions="latest"`` uses each business key's highest surrogate key and
    gives one row per (OrderID, ProductKey); ``"all"`` joins every version,
    repeating a line once per customer version times product version;
    ``"order_date"`` uses the versions valid on the order's date.
    """
    headers = keyed_headers(snap, dim_customers, dim_dates, versions)
    lines = loadable_lines(snap)
    if versions == "order_date":
        keyed = lookup_key_at(lines.join(headers, "order_id"), dim_products, PRODUCTS, "product_id", "OrderDateKey")
    else:  # products first: lines are shuffled by product before they carry their headers' columns
        keyed = lookup_surrogate_key(lines, dim_products, PRODUCTS, ["product_id"], versions).join(headers, "order_id")
    return keyed.select(
        F.col("order_id").alias("OrderID"),
        F.col("CustomerKey"),
        F.col("OrderDateKey"),
        F.col("ProductKey"),
        "ActualOrderUnitPrice", "ActualOrderQuantity",
    )


def classified_lines(snap: Snapshot, dim_products: DataFrame, dim_customers: DataFrame,
                     dim_dates: DataFrame) -> DataFrame:
    """Every distinct order line with the first reason it is left out, or 'loaded'.

    Columns: order_id, product_id, unit_price, quantity, reason, lines (how
    many distinct rows the entry stands for: conflicting keys stand for all
    their variants).
    """
    line_prof = snap.profile("order_details")
    head_prof = snap.profile("order_headers").select(
        "order_id", F.col(VARIANTS).alias("_h_variants"), "customer_id", "order_date")
    prods = key_versions(dim_products, PRODUCTS).select(
        F.col("ProductID").alias("product_id"), F.lit(True).alias("_known_product"))
    custs = key_versions(dim_customers, CUSTOMERS).select(
        F.col("CustomerID").alias("customer_id"), F.lit(True).alias("_known_customer"))
    dates = dim_dates.select(F.col("DateKey").alias("_date_key"), F.lit(True).alias("_in_calendar"))

    j = (priced(line_prof)
         .join(head_prof, "order_id", "left")
         .join(prods, "product_id", "left")
         .join(custs, "customer_id", "left")
         .withColumn("_date_key", date_key("order_date"))
         .join(dates, "_date_key", "left"))
    reason = (
        F.when(F.col("product_id").isNotNull() & (F.col(VARIANTS) > 1), F.lit("conflicting_line"))
        .when(F.col("_h_variants").isNull(), F.lit("no_header"))
        .when(F.col("_h_variants") > 1, F.lit("conflicting_header"))
        .when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("_known_product").isNull(), F.lit("unknown_product"))
        .when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("_known_customer").isNull(), F.lit("unknown_customer"))
        .when(F.col("order_date").isNull(), F.lit("null_order_date"))
        .when(F.col("_in_calendar").isNull(), F.lit("outside_calendar"))
        .when(~F.col("_fits"), F.lit("price_overflow"))
        .otherwise(F.lit("loaded"))
    )
    return j.select("order_id", "product_id", "unit_price", "quantity", reason.alias("reason"),
                    F.col(VARIANTS).cast("bigint").alias("lines"))


def dropped_lines_report(snap: Snapshot, dim_products: DataFrame, dim_customers: DataFrame,
                         dim_dates: DataFrame) -> DataFrame:
    """Distinct order lines per reason they are left out; every reason listed."""
    counts = (classified_lines(snap, dim_products, dim_customers, dim_dates)
              .groupBy("reason").agg(F.sum("lines").alias("lines")))
    spark = counts.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(DROP_REASONS)], "reason string, _order int")
    return (reasons.join(counts, "reason", "left")
            .select("reason", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")))


def quarantined_lines(snap: Snapshot) -> DataFrame:
    """Order lines set aside by the fact build, with their reason.

    Conflicting lines, lines of conflicting headers and prices that do not
    fit decimal(10,2).  Shape: ``order_id, product_id, unit_price, quantity,
    reason``; conflicting keys list every variant.
    """
    prof = snap.profile("order_details")
    cols = ["order_id", "product_id", "unit_price", "quantity"]
    known = F.col("product_id").isNotNull()
    conflicting_keys = prof.where(known & (F.col(VARIANTS) > 1)).select("order_id", "product_id")
    details = snap.table("order_details")
    conflicting = (details.join(conflicting_keys, ["order_id", "product_id"], "left_semi").distinct()
                   .withColumn("reason", F.lit("conflicting_line")))
    # Keys with one distinct row are that row; null product ids group as one
    # key in the profile, so their distinct rows come from the table itself.
    unique = prof.where(known & (F.col(VARIANTS) == 1)).select(*cols).unionByName(
        details.where(~known).select(*cols).distinct())
    of_bad_header = (unique.join(snap.rejected("order_headers"), "order_id", "left_semi")
                     .withColumn("reason", F.lit("conflicting_header")))
    overflow = priced(unique).where(~F.col("_fits")).select(*cols).withColumn("reason", F.lit("price_overflow"))
    return conflicting.unionByName(of_bad_header).unionByName(overflow)
