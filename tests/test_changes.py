"""Change labels between consecutive extracts, against a brute-force count."""

import datetime as dt
from collections import Counter

from starload.operators.changes import CHANGES, extract_changes
from starload.specs import DimensionSpec

SPEC = DimensionSpec("Dim", ("id",), ("name", "city"), "key")

D = [dt.date(1996, 1, 1), dt.date(1997, 1, 1), dt.date(1998, 1, 1), dt.date(1999, 1, 1), dt.date(2000, 1, 1)]

# Made-up source views per extract: (id, name, city).  The fourth extract is
# empty; nulls compare equal to nulls; 'tea' and 'Tea' differ.
VIEWS = {
    D[0]: [(1, "Tea", None), (2, "Jam", "Oslo"), (3, "Oil", "Rome")],
    D[1]: [(1, "Tea", None), (2, "Fig", "Oslo"), (4, "Rye", None)],
    D[2]: [(1, "tea", None), (3, "Oil", "Rome"), (4, "Rye", None)],
    D[3]: [],
    D[4]: [(1, "tea", None), (2, "Fig", "Oslo"), (5, "Salt", "Bern")],
}


def brute_force():
    out = Counter()
    for i in range(1, len(D)):
        cur = {r[0]: r[1:] for r in VIEWS[D[i]]}
        prev = {r[0]: r[1:] for r in VIEWS[D[i - 1]]}
        seen = {r[0] for d in D[: i - 1] for r in VIEWS[d]}
        for c in CHANGES:
            out[(D[i], c)] += 0
        for k, v in cur.items():
            if k in prev:
                out[(D[i], "unchanged" if prev[k] == v else "changed")] += 1
            else:
                out[(D[i], "returned" if k in seen else "new")] += 1
        for k in prev:
            if k not in cur:
                out[(D[i], "vanished")] += 1
    return dict(out)


def test_extract_changes_match_brute_force(spark):
    rows = spark.createDataFrame(
        [(d, *r) for d, rs in VIEWS.items() for r in rs], "extract_date date, id int, name string, city string")
    dates = spark.createDataFrame([(d,) for d in D], "extract_date date")
    got = {(r.extract_date, r.change): r.keys for r in extract_changes(rows, dates, SPEC).collect()}
    assert got == brute_force()
    assert got[(D[4], "returned")] == 2 and got[(D[3], "vanished")] == 3 and got[(D[2], "changed")] == 1


def test_case_insensitive_spec_sees_no_change(spark):
    rows = spark.createDataFrame(
        [(D[0], 1, "Tea ", None), (D[1], 1, "tea", None)], "extract_date date, id int, name string, city string")
    dates = spark.createDataFrame([(D[0],), (D[1],)], "extract_date date")
    got = {r.change: r.keys for r in extract_changes(rows, dates, SPEC.ignoring_case("name")).collect()}
    assert got["unchanged"] == 1 and got["changed"] == 0
