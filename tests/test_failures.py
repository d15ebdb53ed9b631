"""Failures are errors, never empty or stale tables; streamed dimensions survive replays."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starload.operators.keys import lookup_key_at
from starload.plans.loads import LoadFailed, StepResult, _message, require_success
from starload.plans.star import PRODUCTS
from starload.runtime import new_folder
from starload.sources.extracts import read_sources
from starload.sources.warehouse import Part, Warehouse
from starload.streaming.dimensions import DimensionStream, LateExtractError


def test_missing_published_folder_raises(spark):
    wh = Warehouse.create(spark)
    assert wh.read("DimDates").count() == 0  # never published: empty
    wh.publish("r00001-test", {"DimDates": {"": Part(f"{wh.root}/runs/absent/DimDates", 1)}})
    with pytest.raises(AnalysisException):
        wh.read("DimDates")


def test_unreadable_manifest_raises(spark):
    root = new_folder(spark, "warehouse")
    spark.range(1).selectExpr("'broken' AS text").write.text(f"{root}/_manifest/seq=1")
    with pytest.raises(Exception, match="(?i)parquet|schema"):
        Warehouse(spark, root).published


def test_failed_steps_raise_with_their_whole_message():
    text = "first line\n" + "x" * 2000
    assert _message(ValueError(text)) == f"ValueError: {text}"
    with pytest.raises(LoadFailed, match="x{2000}"):
        require_success([StepResult(1, "fill", -1, 0, text)])


def test_streamed_batch_applies_once_and_late_extracts_raise(spark, data_dir):
    sources = read_sources(spark, f"{data_dir}/sf0.001")
    wh = Warehouse.create(spark)
    stream = DimensionStream(wh, sources["category_extracts"])
    later = sources["product_extracts"].where(F.col("extract_date") > dt.date(1998, 7, 1))
    stream._sync("product_extracts", "DimProducts", later, 0)
    once = wh.read("DimProducts").count()
    stream._sync("product_extracts", "DimProducts", later, 0)
    table = wh.read("DimProducts")
    assert table.count() == once and table.where("EndDate < StartDate").isEmpty()
    early = sources["product_extracts"].where(F.col("extract_date") == dt.date(1998, 7, 1))
    with pytest.raises(LateExtractError):
        stream._sync("product_extracts", "DimProducts", early, 1)
    assert wh.read("DimProducts").count() == once


def test_key_of_the_version_valid_on_a_date(spark):
    dim = spark.createDataFrame([(1, 7, 19980701), (2, 7, 19990701), (3, 8, 19990701)], "ProductKey long, ProductID long, StartDate int")
    lines = spark.createDataFrame([(7, 19970101), (7, 19990630), (7, 19990701), (8, 19900101), (9, 20000101)], "product_id long, day int")
    found = lookup_key_at(lines, dim, PRODUCTS, "product_id", "day")
    assert sorted((r.product_id, r.day, r.ProductKey) for r in found.collect()) == [
        (7, 19970101, 1), (7, 19990630, 1), (7, 19990701, 2), (8, 19900101, 3)]
