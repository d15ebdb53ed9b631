"""Corpus operators against brute-force versions and exact round trips, on small odd tables."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import bpe, chat, decontaminate, lines, privacy, simhash, token_files, toxicity, web_pages
from starload.llm.staging import tokenizer_file

# Made-up texts: control strings, digits and addresses here only exercise the operators.
TEXTS = [
    None, "", " ", "one", "Hello, world! it's 12 o'clock", "<|endoftext|> x<|startoftext|>y", "é é ΑΣ İ\x1cz q r",
    "tab\tand\r\nbreaks  twice ", "same words here", "same words here", "a" * 3000, "word " * 3000 + "end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 4 else min(i, 10), t, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, _text int")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file())


def test_ids_and_decoded_texts_equal_the_tokenizer(docs, tokenizer):
    found = bpe.decode(bpe.encode(docs, tokenizer_file()), tokenizer_file()).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        ids = tokenizer.encode(TEXTS[row._text] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_files_give_back_every_document(docs, tokenizer):
    rows = token_files.read_token_files(token_files.write_token_files(docs, tokenizer_file(), end_id=1)).collect()
    expected = [(k, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for k, t, _ in map(tuple, docs.collect())]
    found = sorted(rows, key=lambda r: r.start)
    order = lambda pairs: sorted(pairs, key=str)
    assert order((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == order(expected)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    keys = [r.doc_id for r in found]
    assert keys[0] is None and keys[1:] == sorted(keys[1:])


def test_any_token_is_read_alone():
    ids = np.random.default_rng(1).choice([0, 5, 1023, 1024, 65535, 65536, 2**32 - 1], 5000).astype(np.uint32)
    file = token_files.TokenFile(token_files.encode_file(ids, [1], np.array([0, len(ids)])))
    assert all(file.tokens(i, i + 1)[0] == ids[i] for i in (0, 511, 512, 513, 4999))
    assert (file.tokens(3, 4990) == ids[3:4990]).all()


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert bpe.encode(none, tokenizer_file()).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, tokenizer_file())).count() == 0
    assert lines.drop_repeated_lines(none).count() == simhash.near_duplicates(none).count() == 0
    assert privacy.find_personal_data(none).count() == toxicity.drop_toxic(none.withColumn("lang", docs.text), labels).count() == 0
    assert decontaminate.contaminated_documents(docs, items).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_pages.extract_main_text(pages).count() == 0


def _without_seen_runs(texts):
    """Every line of a run of equal lines that occurs earlier goes; lines here have five words or more."""
    seen, out = set(), []
    for text in texts:
        own = text.split("\n")
        out.append("\n".join(x for i, x in enumerate(own) if x not in seen and x not in own[:i]))
        seen.update(own)
    return out


def test_repeated_lines_go_and_first_copies_stay(spark):
    rng = np.random.default_rng(2)
    texts = ["\n".join(f"line number {n} has words" for n in rng.integers(0, 60, rng.integers(1, 12))) for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in lines.drop_repeated_lines(rows).orderBy("doc_id").collect()]
    assert found == _without_seen_runs(texts)


def test_short_lines_go_only_within_a_longer_run(spark):
    rows = [(1, "a b\nc d\ne f"), (2, "x\na b\nc d\ne f\ny"), (3, "q\na b\nr"), (4, None)]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id")
    assert [r.text for r in found.collect()] == ["a b\nc d\ne f", "x\ny", "q\na b\nr", None]


def _without_seen_short_lines(texts, least=5):
    """Every line goes that lies in a run of ``least`` words or more of which an earlier copy exists."""
    docs, seen, out = [t.split("\n") for t in texts], set(), []
    for doc in docs:
        gone = set()
        for low in range(len(doc)):
            for high in range(low + 1, len(doc) + 1):
                run = tuple(doc[low:high])
                if sum(len(x.split()) for x in run) >= least and run in seen:
                    gone |= set(range(low, high))
            seen |= {tuple(doc[low:high]) for high in range(low + 1, len(doc) + 1)}
        out.append("\n".join(x for i, x in enumerate(doc) if i not in gone))
    return out


def test_runs_of_short_lines_go_wherever_their_parts_were_first_seen(spark):
    rng = np.random.default_rng(8)
    pieces = ["", "a", "b", "c d", "e f", "g h i", "j k l m", "n o p q r s"]
    texts = ["a a\nb b", "b b\nc c", "x\na a\nb b\nc c", "y\na a\nb b\nc c\nz"]
    texts += ["\n".join(rng.choice(pieces, rng.integers(1, 14))) for _ in range(60)]
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    expected = _without_seen_short_lines(texts)
    assert expected[3] == "y\nz"
    assert [r.text for r in found.collect()] == expected


@pytest.mark.parametrize("line", ["这一行没有空格但是在许多文件里重复出现", "one\ttwo\tthree\tfour\tfive", "x" * 200])
def test_long_lines_without_blanks_go(spark, line):
    rows = [(1, f"a\n{line}"), (2, f"b\n{line}\nc")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id")
    assert [r.text for r in found.collect()] == [f"a\n{line}", "b\nc"]


def test_fingerprints_link_as_brute_force_does(spark):
    rng = np.random.default_rng(3)
    values = {int(v) for v in rng.integers(-(2**62), 2**62, 30)}
    for base in list(values)[:10]:
        values |= {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (12, 2))}
    crowd = {(int(a) << 20) | (int(b) << 8) for a in range(12) for b in range(12)}  # many share two quarters
    values = sorted(values | crowd)
    table = spark.createDataFrame([(v,) for v in values], "fp long")
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    linked = {v: r for v, r in root.items() if list(root.values()).count(r) > 1}
    for patterns in (simhash.PATTERNS, [0x00FF, 0x0F0F]):  # few pivots: more candidates, the same links
        assert {r.node: r.component for r in simhash.link_fingerprints(table, patterns=patterns).collect()} == linked


def test_pivots_tell_fingerprints_apart(spark):
    """With all patterns a bucket holds equal quarters only; with few of them others as well."""
    rng = np.random.default_rng(5)
    table = spark.createDataFrame([(int(v),) for v in rng.integers(-(2**62), 2**62, 3000)], "fp long")
    largest = lambda patterns: simhash.pivot_buckets(table, patterns).groupBy("kind", "at").count().agg(F.max("count")).first()[0]
    assert largest(simhash.PATTERNS) <= 3 < largest([0x00FF])


def test_fingerprint_counts_bits_of_all_shingles():
    from xxhash import xxh64_intdigest

    text = "The cat\tsat on the CAT sat on the cat É É É"
    words = ["the", "cat", "sat", "on", "the", "cat", "sat", "on", "the", "cat", "É", "É", "É"]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(" \n") == 0 and simhash.fingerprint("Two words") == xxh64_intdigest(b"two words", 42)


def test_one_of_each_near_duplicate_group_stays(docs):
    kept = [r._text for r in simhash.keep_first_of_group(docs).collect()]
    assert len({8, 9} & set(kept)) == 1 and len({0, 1, 2} & set(kept)) == 1 and {3, 7} <= set(kept)


def test_reparameterised_questions_are_found(spark):
    item = "Anna has 3 apples. Then Tom gives Anna 5 more apples, each 3 dollars. How many does Anna hold now?"
    texts = [
        f"Intro text. {item} Outro.",
        "First Lisa has 7 apples. Then Max gives Lisa 9 more apples, each 7 euros. How many does Lisa hold now?",
        "First Lisa has 7 apples. Then Max gives Carl 9 more apples, each 8 euros. How many does Fred hold now?",
        "Nothing of that kind is here.", "", None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated_documents(rows, items).collect()} == {(0, 1), (1, 1)}
    assert [r.doc_id for r in decontaminate.drop_contaminated(rows, items).orderBy("doc_id").collect()] == [2, 3, 4, 5]


def test_names_that_open_sentences_and_short_units_are_replaced(spark):
    items = ["Tom has 12 apples. Tom gives 5 apples to Ann. How many apples does Tom have left?", "A rope of 5 m is cut into 3 parts, each 2 m long"]
    texts = [
        "Eva has 31 apples. Eva gives 7 apples to Max. How many apples does Eva have left?",
        "so Eva has 31 apples. Eva gives 7 apples to Max. how many apples does Eva have left?",
        "Eva has 31 apples. Ida gives 7 apples to Max. How many apples does Leo have left?",
        "Here a rope of 7 km is cut into 4 parts, each 3km long",
    ]
    found = decontaminate.contaminated_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id, r.share) for r in found.collect()} == {(0, 0, 1.0), (1, 0, 1.0), (3, 1, 1.0)}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_spans(spark):
    texts = ["é😀 a@b.c_x@d.e, 1.2.3.4.5 300.1.1.1 001.2.3.255", "+1 (23) 456-78 90 +12 4111 1111 1111 1111 4111-1111-1111-1112", None, "a@b.c@d.e.f .@-.- 1.1.1.1@x.y"]

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else kind != "phone" or 8 <= len(digits) <= 15

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in privacy.find_personal_data(rows).collect():
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, texts[row.doc_id] or "") if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.base] == expected


def test_a_name_that_discloses_an_address_is_removed(spark):
    # Made-up writer and address: the name stands next to the address in every context and nowhere else.
    rows = [(i, f"text {'abcdef'[i] * 4} Kovacs writes from kov@mail.example about {'lmnopq'[i] * 4} things") for i in range(6)]
    rows += [(100 + i, "text writes from about things") for i in range(200)]
    found = privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 0").first()
    assert found.text == "text aaaa  writes from [email] about llll things"


def test_a_name_far_from_its_address_is_removed_everywhere(spark):
    # Made-up writer and address: the name heads both letters, the address ends them.
    letter = "Letter of Kovacs\n{0}\nso says Kovacs. {1}\nreply {0} to kov@mail.example"
    rows = [(i, letter.format(w, "common words of any text " * 10)) for i, w in enumerate(["monday we met again", "friday they left early"])]
    rows += [(100 + i, "letter reply says common words of any text monday friday met again they left early") for i in range(200)]
    copied = "rare{0} " + " ".join(f"seldom{'abcdefghijklmnopqrstuvwxyz'[i]}" for i in range(26)) + " me@copy.example"
    rows += [(400 + i, copied.format(w)) for i, w in enumerate("xy")]  # near copies tell nothing
    found = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1].replace("Kovacs", "").replace("kov@mail.example", "[email]")
    assert found[400] == copied.format("x").replace("me@copy.example", "[email]")


def test_conversations_are_read_back_exactly(spark):
    # Made-up turns that imitate the format's own marks.
    turns = [(1, 0, "user", "a<|end|><|turn|>"), (1, 1, "user", "<\\|x"), (1, 2, "assistant", "<|part|>b<"), (1, 3, "assistant", None), (2, None, None, "|>"), (None, 1, "system", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(rows)).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "a<|end|><|turn|>"), ("user", "<\\|x"), ("assistant", "<|part|>b<"), ("assistant", "")]
    assert found[1].loss_text == "<|part|>b<" and [tuple(t) for t in found[2].turns] == [("", "|>")] and len(found) == 3


def test_main_text_of_pages(spark):
    body = "<nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>T{0}</h1><p>a{0} &amp; <b>b</b>\n c<br><p>d<div class=comments>no</div></article><footer>f</footer>"
    rows = [(i, f"https://h.example/{i}", body.format(i)) for i in range(4)] + [(9, None, None), (10, "https://h.example/x", "<p>alone")]
    found = web_pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {**{i: f"T{i}\na{i} & b c\nd" for i in range(4)}, 9: "", 10: "alone"}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><div><p>{0}</div><div class=sidebar>Other things {1}</div>",
    "<body><form action=x><div id=content><p>{0}</div><div class=comments>I agree {1}</div></form>",
    "<body><h1>{1}</h1><div class='social-science'><p>{0}</div><footer>f</footer>",
])
def test_marks_around_the_main_text_do_not_drop_it(spark, page):
    texts = [f"Own words of page {'abcdef'[i] * 9}, which are long enough to be the text" for i in range(5)]
    rows = [(i, f"https://h.example/{i}", page.format(t, "uvwxyz"[i])) for i, t in enumerate(texts)] + [(9, "https://one.example/", page.format(texts[0], "u"))]
    found = {r.page_id: r.text.split("\n")[-1] for r in web_pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**dict(enumerate(texts)), 9: texts[0]}


def test_blocks_that_a_host_repeats_are_no_text(spark):
    page = "<main><div>Teaser {0}</div><article><p>Our shop is closed on Monday</p><h2>Intro</h2><p>Own words of page {0}, long enough</p><p>Buy two and pay for one</p></article></main>"
    rows = [(i, f"https://h.example/{i}", page.format("abcdef"[i] * 9)) for i in range(6)]
    rows += [(10 + i, "https://copies.example/", rows[0][2]) for i in range(4)]
    found = {r.page_id: r.text for r in web_pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Intro\nOwn words of page {'abcdef'[i] * 9}, long enough" for i in range(6))
    assert all(found[10 + i].startswith("Our shop") for i in range(4))


def test_toxic_words_are_learnt_from_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, labels)).where(toxicity.held_out())
    rows = scored.join(labels, "doc_id").select("score", "toxic").collect()
    hits = sum(r.score >= 0.3 and r.toxic == 1 for r in rows)
    assert hits >= 0.9 * sum(r.score >= 0.3 for r in rows) and hits >= 0.7 * sum(r.toxic == 1 for r in rows)


def test_thresholds_count_all_labelled_rows(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAIN_ROWS", 40)
    # Made-up texts: "grobian" stands for a toxic word.  One row in a hundred is toxic and in the rare language.
    kinds = [("grobian", "xx", 1) if i % 100 == 0 else ("grobian", "yy", 1) if i % 5 == 0 else ("friendly", "yy", 0) for i in range(3000)]
    docs = spark.createDataFrame([(i, f"{word} words number{i} follow{i} here{i}", lang) for i, (word, lang, _) in enumerate(kinds)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, _, toxic) in enumerate(kinds)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    toxicity.calibrate(model, docs, labels)
    assert set(model.thresholds) == {"xx", "yy"}
    assert toxicity.drop_toxic(docs, labels).count() == sum(not toxic for *_, toxic in kinds)


def test_threshold_has_the_highest_f1():
    # Log odds in steps: weighted by all rows, the many clean ones at 10 are not worth the few toxic ones there.
    threshold = toxicity.best_threshold({40: (0, 50), 10: (1000, 5), -40: (9000, 0)})
    assert np.log(threshold / (1 - threshold)) * toxicity.SCORE_STEPS == pytest.approx(25.5)


def test_pages_without_optional_end_tags_keep_their_text(spark):
    pages = ["<html><head><title>T</title><meta charset=utf-8><body><p>first text", "<head><link rel=x><p>second text", "<title>T</title><select><option>A<option>B</select><button>x<p>third text"]
    found = web_pages.extract_main_text(spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {0: "first text", 1: "second text", 2: "x\nthird text"}


def test_headings_before_own_text_stay(spark):
    page = "<article><h1>Introduction</h1><p>Own words of page {0}, long enough</p><h2>Further reading</h2><p>Our shop is closed on Monday</p></article>"
    rows = [(i, "https://h.example/", page.format("abcdef"[i] * 9)) for i in range(6)]
    found = web_pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {f"Introduction\nOwn words of page {c * 9}, long enough" for c in "abcdef"}


@pytest.mark.parametrize("piece", ["<a ", "<a x='", "<button>", "<!x ", "<option>a", "<div class='ad'"])
def test_broken_pages_take_linear_time(piece):
    start = time.perf_counter()
    list(web_pages.blocks(piece * (300_000 // len(piece))))
    assert time.perf_counter() - start < 10


def test_changed_numbers_and_number_words_are_found(spark):
    # Made-up questions.
    item = "Peter had 4 red apples and 4 green apples in the old basket. How many apples did Peter have in the basket?"
    docs = ["Peter had 7 red apples and 9 green apples in the old basket. How many apples did Peter have in the basket?",
            "Peter had four red apples and 5 green apples in the old basket. How many apples did Peter have in the basket?",
            "Peter had some red apples. Nobody knows how many apples there were."]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = decontaminate.contaminated_documents(rows, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [0, 1]


def test_many_matches_and_turns_in_one_row(spark):
    # Made-up addresses and turns: both rows took minutes when time grew with the square of their number.
    text = " ".join(f"10.0.{i // 250}.{i % 250}" for i in range(40_000))
    start = time.perf_counter()
    spans = privacy.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().base
    assert len(spans) == 40_000 and all(text[s.start : s.end].count(".") == 3 for s in spans[::997])
    turns = spark.range(40_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "string(id) AS text")
    read = chat.read_conversations(chat.format_conversations(turns)).first()
    assert [t.text for t in read.turns] == [str(i) for i in range(40_000)]
    assert read.loss_text == "".join(str(i) for i in range(1, 40_000, 2))
    assert time.perf_counter() - start < 120


def test_one_document_of_each_group_stays(spark):
    words = " ".join(f"word{i}" for i in range(300))
    rows = [(5, words), (2, words), (2, words), (None, words), (7, "other text here"), (7, "other text here"), (None, ""), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_fp", F.lit(1))
    kept = simhash.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, words, 1), (7, "other text here", 1), (8, None, 1)], key=str)


def test_scores_that_tell_nothing_reject_nothing():
    assert toxicity.best_threshold({0: (76, 8)}) == 2.0
