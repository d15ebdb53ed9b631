"""A plain-Python model of the loader's semantics, for comparing small runs.

It reads the source tables with pyarrow and computes dimension histories,
fact sources, merge actions and drop reasons row by row, with none of the
Spark code.  Only for the small test tables.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

TABLES = ("category_extracts", "product_extracts", "customer_extracts", "order_headers", "order_details")
KEYS = {
    "category_extracts": ("category_id",),
    "product_extracts": ("product_id",),
    "customer_extracts": ("customer_id",),
    "order_headers": ("order_id",),
    "order_details": ("order_id", "product_id"),
}


def load(folder: str) -> dict[str, list[dict]]:
    return {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in TABLES}


def extract_dates(src) -> list[dt.date]:
    return sorted({r["extract_date"] for r in src["product_extracts"]})


def key_of(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def at(src, table, d):
    return [{k: v for k, v in r.items() if k != "extract_date"} for r in src[table] if r["extract_date"] == d]


def split(rows, keys):
    """(loadable rows by key, conflicting keys) of one extract's rows."""
    distinct = {tuple(sorted(r.items())) for r in rows}
    by_key = defaultdict(list)
    for t in distinct:
        r = dict(t)
        k = tuple(r[c] for c in keys)
        if any(v is None for v in k):
            continue
        by_key[k].append(r)
    ok = {k: v[0] for k, v in by_key.items() if len(v) == 1}
    bad = {k for k, v in by_key.items() if len(v) > 1}
    return ok, bad


def cut(v, n=100):
    return None if v is None else v[:n]


def dim_products_source(src, d):
    prods, _ = split(at(src, "product_extracts", d), ("product_id",))
    cats, _ = split(at(src, "category_extracts", d), ("category_id",))
    out = {}
    for (pid,), p in prods.items():
        c = cats.get((p["category_id"],))
        if p["category_id"] is None or c is None:
            continue
        out[pid] = (cut(p["product_name"]), p["category_id"], cut(c["category_name"]))
    return out


def dim_customers_source(src, d):
    custs, _ = split(at(src, "customer_extracts", d), ("customer_id",))
    return {cid: (cut(c["company_name"]), cut(c["city"]), cut(c["country"])) for (cid,), c in custs.items()}


def rejected(src, table, key, d):
    return {k[0] for k in split(at(src, table, d), (key,))[1]}


def fold(v):
    return None if v is None else v.rstrip(" ").lower()


def same(a, b, ci):
    if not ci:
        return a == b
    return all((fold(x) == fold(y)) if isinstance(x, str) or isinstance(y, str) else x == y for x, y in zip(a, b))


def sync(dim: list[dict], source: dict, rej: set, run_key: int, restamp=False, ci=False, close_absent=True):
    """One type-2 sync; rows are dicts with key, bk, vals, start, end, cur."""
    dim = [dict(r) for r in dim]
    current = {r["bk"]: r for r in dim if r["cur"] == 1}
    next_key = max((r["key"] for r in dim), default=0)
    touched = set()
    new_keys = []
    for bk in sorted(source):
        r = current.get(bk)
        if r is None:
            new_keys.append(bk)
            touched.add(bk)
        elif not same(r["vals"], source[bk], ci):
            r["end"], r["cur"] = run_key, 0
            new_keys.append(bk)
            touched.add(bk)
    if close_absent:
        for bk, r in current.items():
            if bk not in source and bk not in rej:
                r["end"], r["cur"] = run_key, 0
                touched.add(bk)
    if restamp:
        for r in dim:
            if r["bk"] in touched and r["cur"] == 0 and r["end"] != run_key:
                r["end"] = run_key
    for bk in new_keys:
        next_key += 1
        dim.append({"key": next_key, "bk": bk, "vals": source[bk], "start": run_key, "end": None, "cur": 1})
    return dim


def replay(src, which: str, through=None, restamp=False, ci=False):
    dim = []
    for d in extract_dates(src):
        if through is not None and d > through:
            break
        if which == "products":
            dim = sync(dim, dim_products_source(src, d), rejected(src, "product_extracts", "product_id", d),
                       key_of(d), restamp, ci)
        else:
            dim = sync(dim, dim_customers_source(src, d), rejected(src, "customer_extracts", "customer_id", d),
                       key_of(d), restamp, ci)
    return dim


def as_rows(dim):
    return Counter((r["key"], r["bk"], *r["vals"], r["start"], r["end"], r["cur"]) for r in dim)


def round2(v: Decimal | None):
    return None if v is None else v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def fits(v):
    return v is None or abs(v) <= Decimal("99999999.99")


def fact_source(src, d, dim_p, dim_c, calendar=(19900101, 19991231), versions="latest"):
    lines, _ = split(at(src, "order_details", d), ("order_id", "product_id"))
    heads, _ = split(at(src, "order_headers", d), ("order_id",))

    def lookup(dim):
        m = defaultdict(list)
        for r in dim:
            m[r["bk"]].append(r["key"])
        return {k: ([max(v)] if versions == "latest" else v) for k, v in m.items()}

    pk, ck = lookup(dim_p), lookup(dim_c)
    out = Counter()
    for (oid, pid), line in lines.items():
        h = heads.get((oid,))
        price = round2(line["unit_price"])
        if h is None or not fits(price) or h["order_date"] is None:
            continue
        dk = key_of(h["order_date"])
        if not (calendar[0] <= dk <= calendar[1]):
            continue
        for c in ck.get(h["customer_id"], []):
            for p in pk.get(pid, []):
                out[(oid, c, dk, p, price, line["quantity"])] += 1
    return out


def merge(target: Counter, source: Counter):
    """Actions by (OrderID, ProductKey) for unique keys on both sides."""
    t = {(r[0], r[3]): r for r in target}
    s = {(r[0], r[3]): r for r in source}
    acts = Counter()
    for k in t.keys() | s.keys():
        if k not in t:
            acts["insert"] += 1
        elif k not in s:
            acts["delete"] += 1
        elif t[k] == s[k]:
            acts["unchanged"] += 1
        else:
            acts["update"] += 1
    return acts
