import itertools

from starload.operators.integrity import dimension_checks, key_blocks, overlapping_pairs, validate_foreign_keys
from starload.specs import INCREMENTAL, DimensionSpec, ForeignKey

SPEC = DimensionSpec("Dim", ("id",), ("name",), "key")
SCHEMA = "key long, id int, name string, StartDate int, EndDate int, IsCurrent int"


def test_null_keys_pass_orphans_reported(spark):
    facts = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 99)], "OrderID long, ProductKey long")
    dim = spark.createDataFrame([(10,), (10,)], "ProductKey long")
    fk = ForeignKey("fkP", "Fact", "ProductKey", "Dim", "ProductKey")
    r = validate_foreign_keys(facts, {"Dim": dim}, [fk]).first()
    assert (r.constraint_name, r.orphan_rows, r.null_rows, r.passed) == ("fkP", 2, 1, False)


def test_orphans_among_neighbouring_and_negative_keys(spark):
    keys = [-65, -64, -1, 0, 1, 63, 64, 2**40, None]
    facts = spark.createDataFrame([(k, str(k)) for k in keys * 2], "k long, t string")
    fks = [ForeignKey("number", "Fact", "k", "Dim", "k"), ForeignKey("text", "Fact", "t", "Dim", "t")]
    for lost in keys[:-1]:
        dim = spark.createDataFrame([(k, str(k)) for k in [*keys, 7] if k != lost], "k long, t string")
        got = [tuple(r) for r in validate_foreign_keys(facts, {"Dim": dim}, fks).collect()]
        assert got == [("number", 2, 2, False), ("text", 2, 0, False)]
    got = [tuple(r) for r in validate_foreign_keys(facts, {"Dim": facts}, fks).collect()]
    assert got == [("number", 0, 2, True), ("text", 0, 0, True)]


def test_key_check_moves_few_rows(spark):
    blocks = key_blocks(spark.range(1, 6401), "id")
    assert blocks.count() == 101


def test_overlap_count_matches_pairwise_check(spark):
    rows = [(1, 1, "a", 1, 5, 0), (2, 1, "b", 3, 7, 0), (3, 1, "c", 5, None, 1), (4, 1, "d", 6, 6, 0),
            (5, 2, "e", 1, 2, 0), (6, 2, "f", 2, None, 1), (7, 3, "g", 4, None, 1), (8, 3, "h", 4, 9, 0)]

    def overlaps(a, b):
        if a[4] is not None and a[4] <= a[3] or b[4] is not None and b[4] <= b[3]:
            return False
        end_a = a[4] if a[4] is not None else 10 ** 9
        end_b = b[4] if b[4] is not None else 10 ** 9
        return a[3] < end_b and b[3] < end_a

    expected = sum(1 for a, b in itertools.combinations(rows, 2) if a[1] == b[1] and overlaps(a, b))
    df = spark.createDataFrame(rows, SCHEMA)
    got = sum(r.pairs for r in overlapping_pairs(df, SPEC).collect())
    assert got == expected == 3


def test_dimension_checks(spark):
    dim = spark.createDataFrame([(1, 1, "a", 1, None, 1), (1, 2, "b", 1, None, 1), (3, 2, "c", 1, None, 1)], SCHEMA)
    src = spark.createDataFrame([(1, "a"), (2, "x")], "id int, name string")
    got = {r.check_name: r.violations for r in dimension_checks(dim, SPEC, INCREMENTAL, src).collect()}
    assert got == {"multiple_current": 1, "overlap": 1, "duplicate_key": 1, "current_mismatch": 2}
