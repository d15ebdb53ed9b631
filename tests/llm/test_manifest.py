"""The manifest against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starload.llm import manifest as mf


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, i):
    out = []
    for level in levels[:-1]:
        out.append(("", level[i + 1]) if i % 2 == 0 and i + 1 < len(level) else (level[i - 1], "") if i % 2 else ("", ""))
        i //= 2
    return out


def _expected(rows):
    """(key, digest) to subroot, root and siblings; equal rows have equal subroots but places of their own."""
    groups = {}
    for key, group in rows:
        groups.setdefault(group, []).append((key, _hash(str(key), str(group))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([d for _, d in sorted(groups[g])]) for g in names}
    top = _tree([trees[g][-1][0] for g in names])
    out = []
    for at, g in enumerate(names):
        for i, (key, digest) in enumerate(sorted(groups[g])):
            out.append((key, digest, trees[g][-1][0], top[-1][0], tuple(_siblings(trees[g], i) + _siblings(top, at))))
    return out


@pytest.mark.parametrize("digit", [1, 3, 10])
def test_roots_and_proofs(spark, monkeypatch, digit):
    monkeypatch.setattr(mf, "DIGIT", digit)  # few levels to a record make many steps of a small tree
    rows = [(i, "en") for i in range(37)] + [(i, None) for i in (5, 5, 2)] + [(100, "é"), (7, "de"), (8, "de")]
    table = spark.createDataFrame(rows, "key long, lang string").withColumn("rank_", F.lit(0))
    leaves = table.withColumn("digest", F.sha2(F.concat(F.col("key").cast("string"), F.coalesce("lang", F.lit("None"))), 256))
    built = mf.build_manifest(leaves, "lang", ["key"])
    proofs = mf.prove(built, built.leaves).withColumn("folded", mf.fold(F.col("digest"), F.col("proof"))).collect()
    got = [(r.key, r.digest, r.subroot, built.root, tuple(map(tuple, r.proof))) for r in proofs]
    assert sorted(got) == sorted(_expected(rows))
    assert all(r.folded == built.root for r in proofs)


def test_proofs_of_a_few_leaves_and_of_changed_ones(spark):
    leaves = spark.range(3000).select(F.col("id").alias("key"), F.lit("a").alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    built = mf.build_manifest(leaves, "part", ["key"])
    asked = mf.prove(built, built.leaves.where("key in (0, 1024, 2999)"))
    changed = asked.select("key", mf.fold(F.col("digest"), F.col("proof")).alias("right"), mf.fold(F.sha2(F.lit("x"), 256), F.col("proof")).alias("wrong")).collect()
    assert sorted(r.key for r in changed) == [0, 1024, 2999]
    assert all(r.right == built.root != r.wrong for r in changed)


def test_empty_table_and_one_row(spark):
    leaves = spark.createDataFrame([(1, "a", "d" * 64)], "key long, part string, digest string")
    none = mf.build_manifest(leaves.where("false"), "part", ["key"])
    assert none.root is None and mf.prove(none, none.leaves).count() == 0
    one = mf.build_manifest(leaves, "part", ["key"])
    assert one.root == "d" * 64 and mf.prove(one, one.leaves).first()["proof"] == []


def test_fields_keep_their_places(spark):
    rows = spark.createDataFrame([("ab", "c", 1), ("a", "bc", 1), (None, "-", None), ("-", None, None), ("é", "", 1)], "a string, b string, n int")
    found = [r[0] for r in rows.select(mf.fields_digest([F.col(c) for c in rows.columns])).collect()]
    assert len(set(found)) == 5 and found[4] == _hash("2:é0:1:1") and found[2] == _hash("-1:--")
