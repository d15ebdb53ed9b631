"""Declared schemas of the landed source tables and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starload.functions.calendar import DIM_DATES_SCHEMA


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "category_extracts": _schema(
        ("category_id", IntegerType()), ("extract_date", DateType()), ("category_name", StringType())),
    "product_extracts": _schema(
        ("extract_date", DateType()), ("product_id", LongType()), ("product_name", StringType()),
        ("category_id", IntegerType())),
    "customer_extracts": _schema(
        ("extract_date", DateType()), ("customer_id", StringType()), ("company_name", StringType()),
        ("city", StringType()), ("country", StringType())),
    "order_headers": _schema(
        ("extract_date", DateType()), ("order_id", LongType()), ("customer_id", StringType()),
        ("order_date", TimestampNTZType()), ("entered_at", TimestampNTZType())),
    "order_details": _schema(
        ("extract_date", DateType()), ("order_id", LongType()), ("product_id", LongType()),
        ("unit_price", DecimalType(19, 4)), ("quantity", IntegerType())),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Business key of each source table.
BUSINESS_KEYS: dict[str, tuple[str, ...]] = {
    "category_extracts": ("category_id",),
    "product_extracts": ("product_id",),
    "customer_extracts": ("customer_id",),
    "order_headers": ("order_id",),
    "order_details": ("order_id", "product_id"),
}


def dim_products_schema(flag_type: DataType = IntegerType()) -> StructType:
    return _schema(
        ("ProductKey", LongType()), ("ProductID", LongType()), ("ProductName", StringType()),
        ("ProductCategoryID", IntegerType()), ("ProductCategoryName", StringType()),
        ("StartDate", IntegerType()), ("EndDate", IntegerType()), ("IsCurrent", flag_type))


def dim_customers_schema(flag_type: DataType = IntegerType()) -> StructType:
    return _schema(
        ("CustomerKey", LongType()), ("CustomerID", StringType()), ("CustomerName", StringType()),
        ("CustomerCity", StringType()), ("CustomerCountry", StringType()),
        ("StartDate", IntegerType()), ("EndDate", IntegerType()), ("IsCurrent", flag_type))


FACT_ORDERS_SCHEMA = _schema(
    ("OrderID", LongType()), ("CustomerKey", LongType()), ("OrderDateKey", IntegerType()),
    ("ProductKey", LongType()), ("ActualOrderUnitPrice", DecimalType(10, 2)),
    ("ActualOrderQuantity", IntegerType()))

# The lasting log of fact lines that incremental runs inserted, updated or deleted.
FACT_CHANGES = "FactOrdersChanges"
FACT_CHANGES_SCHEMA = _schema(
    ("RunDate", IntegerType()), ("OrderID", LongType()), ("ProductKey", LongType()), ("action", StringType()),
    *[(f.name + side, f.dataType) for f in FACT_ORDERS_SCHEMA.fields if f.name not in ("OrderID", "ProductKey")
      for side in ("Before", "After")])

STATUS_SCHEMA = _schema(
    ("Step", IntegerType()), ("Object", StringType()), ("Status", IntegerType()),
    ("Rows", LongType()), ("Message", StringType()))

QUARANTINE_SCHEMA = _schema(
    ("table_name", StringType()), ("extract_date", DateType()), ("business_key", StringType()),
    ("reason", StringType()), ("row_json", StringType()))


def warehouse_schemas(flag_type: DataType = IntegerType()) -> dict[str, StructType]:
    """The four star tables for a flag convention's ``IsCurrent`` type."""
    return {
        "DimProducts": dim_products_schema(flag_type),
        "DimCustomers": dim_customers_schema(flag_type),
        "DimDates": DIM_DATES_SCHEMA,
        "FactOrders": FACT_ORDERS_SCHEMA,
    }


WAREHOUSE_TABLES: tuple[str, ...] = ("DimProducts", "DimCustomers", "DimDates", "FactOrders")
