"""Personal data in texts, and the terms that give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern.  The words of
their documents are weighed by what they disclose: over the whole corpus, how much likelier is a
protected value in a document with the word than in any?  If that reaches ``DISCLOSURE`` of the
information needed to single the value out, the word is protected in the whole document as well:
with the value masked, it would still point to it.

Every word of a document goes with its values once, so the estimate leaves one document out.
Documents count once for each distinct context of a value, and not at all where a value's
documents share nearly all their words: copies are no evidence.  Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.arrays import fold_lists, with_parts
from starload.llm.staging import free_name, read_table, stage, text_of

DISCLOSURE = 0.8  # share of a value's information content that a word may reveal
COPIES = 0.9  # share of words that two documents of a value have in common on average if they are near copies
CONTEXT = 60  # characters on either side of a value that tell its contexts apart
KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and starts outside a run keep the time linear in the text; the matches stay the same.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """All matches with their code point offsets: what lies between them gives the places."""
    pattern = F.lit(pattern)
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(end.alias("at"), F.concat(state["found"], span.cast(_SPANS)).alias("found"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))
    return F.filter(fold_lists(both, first, ["at", "found"], ["found"], add)["found"], lambda s: s["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_ip(value: Column) -> Column:
    small = lambda part: F.coalesce(F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False))
    return F.forall(F.split(value, r"\."), small)


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)


#: Pattern, a quick test that a text can hold a match, and what a match must satisfy.
RULES: dict[str, tuple[str, Callable[[Column], Column], Callable[[Column], Column]]] = {
    "email": (EMAIL, lambda t: t.contains("@"), lambda v: F.lit(True)),
    "ip": (IP, lambda t: t.rlike(r"[0-9]\.[0-9]"), _is_ip),
    "card": (CARD, lambda t: t.rlike(r"[0-9](?:[ -]?[0-9]){15}"), _is_card),
    "phone": (PHONE, lambda t: t.contains("+"), lambda v: F.length(_digits(v)).between(8, 15)),
}


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a text: kind, start, end (exclusive) and value, by kind and start.

    Matches of one kind do not overlap; those of different kinds may.
    """
    found = [F.when(may(text), F.filter(_matches(text, pattern, kind), lambda s: ok(s["value"]))).otherwise(F.array().cast(_SPANS)) for kind, (pattern, may, ok) in RULES.items()]
    return F.concat(*found)


def _context(part: Callable[[Column, Column], Column], span: Column) -> Column:
    """A hash of the whole words near a span; ``part`` cuts a piece out of its text."""
    begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = part(begin, span["start"] - begin)
    after = part(span["end"], F.lit(CONTEXT))
    words = lambda part, pattern: F.regexp_extract_all(F.lower(part), F.lit(pattern), F.lit(0))
    return F.xxhash64(words(before, r"(?<=\P{L})\p{L}{3,}"), words(after, r"(?<!\p{L})\p{L}{3,}(?=\P{L})"))


def _words(text: Column) -> Column:
    """The different words of three letters or more, lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0)))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, two hashes ``id1`` and ``id2`` of the row, ``base`` spans and ``terms`` spans of every document.

    ``terms`` are the words that disclose a value of the same document.  A null or empty text has
    no spans.  Rows equal in key and text get equal results.  Other columns are not used.
    """
    body = text_of(text)
    ids = [F.xxhash64(F.lit(i), F.col(key), body).alias(f"id{i}") for i in (1, 2)]
    spans = docs.select(F.col(key).alias("key"), *ids, body.alias("body"), personal_spans(body).alias("base"))
    near = with_parts(F.col("body"), lambda part: F.transform(
        "base", lambda s: F.struct(F.lower(s["value"]).alias("value"), _context(part, s).alias("context"))))
    words = F.when(F.size("base") > 0, _words(F.col("body")))
    rows = stage(spans.select("key", "id1", "id2", "base", near.alias("near"), words.alias("words")), "personal-spans")

    holders = rows.where(F.size("base") > 0)
    contexts = holders.select("id1", "id2", F.explode("near").alias("near")).select("id1", "id2", "near.*")
    distinct = contexts.groupBy("value", "context").agg(F.min(F.struct("id1", "id2")).alias("id")).groupBy("value", "id").agg(F.count(F.lit(1)).alias("n"))
    of_value = distinct.groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    shared = stage(distinct.join(of_value.where("n_value > 1"), "value").select("value", "n_value", "id.*"), "shared-values")  # others have nothing left without one document
    of_doc = holders.select("id1", "id2", "words").dropDuplicates(["id1", "id2"])
    together = shared.join(of_doc, ["id1", "id2"]).select("value", "n_value", F.explode("words").alias("word"))
    counts = stage(together.groupBy("value", "n_value", "word").agg(F.count(F.lit(1)).alias("n_both")), "value-words")
    n = F.col("n_both").cast("double")
    common = counts.groupBy("value").agg((F.sum(n * (n - 1)) / F.sum(n * (F.col("n_value") - 1))).alias("common"))
    pairs = counts.where("n_both > 1").join(common.where(F.col("common") < COPIES).select("value"), "value")

    everywhere = docs.select(F.explode(_words(body)).alias("word"))
    frequency = everywhere.groupBy("word").agg(F.count(F.lit(1)).alias("n_word")).join(pairs.select("word").distinct(), "word")
    total = F.lit(max(rows.count(), 1))
    anywhere = F.col("n_value") / total
    likelier = F.log2((F.col("n_both") - 1 + anywhere) / F.col("n_word") / anywhere)
    needed = -F.log2(anywhere)
    telling = stage(pairs.join(frequency, "word").where((needed > 0) & (likelier >= DISCLOSURE * needed)).select("value", "word"), "telling-words")

    own = contexts.select("id1", "id2", "value").distinct().join(telling, "value")
    held = own.join(of_doc, ["id1", "id2"]).where(F.array_contains("words", F.col("word")))
    terms = stage(held.groupBy("id1", "id2").agg(F.collect_set("word").alias("words")), "document-terms")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    places = F.transform(_matches(F.col("body"), pattern, "term"), lambda s: s.withField("value", F.lower(s["value"])))
    outside = F.filter(places, lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    added = spans.select("id1", "id2", "body", "base").join(terms, ["id1", "id2"]).select("id1", "id2", outside.alias("terms")).dropDuplicates(["id1", "id2"])
    found = rows.select("key", "id1", "id2", "base").join(stage(added, "term-spans"), ["id1", "id2"], "left")
    return found.select(F.col("key").alias(key), "id1", "id2", "base", F.coalesce("terms", F.array().cast(_SPANS)).alias("terms"))


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data generalised to its kind, as ``[email]``, and disclosing terms removed.

    Where spans overlap, the first one counts, and the longest of those that start together.
    A null text stays null.
    """
    found = find_personal_data(docs.select(key, text), key, text).dropDuplicates(["id1", "id2"])
    names = {n: free_name(docs, f"_{n}") for n in ("id1", "id2", "spans")}
    spans = F.array_sort(F.transform(F.concat("base", "terms"), lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("minus_end"), s["kind"].alias("kind"))))
    edits = stage(found.select(F.col("id1").alias(names["id1"]), F.col("id2").alias(names["id2"]), spans.alias(names["spans"])).where(F.size(names["spans"]) > 0), "text-edits")
    body = text_of(text)
    keyed = docs.withColumns({names[f"id{i}"]: F.xxhash64(F.lit(i), F.col(key), body) for i in (1, 2)})

    def mask(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        gap = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        moved = F.struct((-span["minus_end"]).alias("at"), F.concat(state["out"], F.array(gap, label)).alias("out"))
        return F.when(span["start"] >= state["at"], moved).otherwise(state)

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    end = lambda s: F.concat(F.array_join(s["out"], ""), F.substring(F.col(text), s["at"] + 1, F.length(text)))
    edited = F.when(F.col(names["spans"]).isNull(), F.col(text)).otherwise(F.aggregate(names["spans"], first, mask, end))
    rows = keyed.join(edits, [names["id1"], names["id2"]], "left")
    return rows.select(*(edited.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data, and of the terms that disclose it, in all documents."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "terms")).alias("spans"))
