"""Main text of web pages by the templates that pages of one host share.

Containers and blocks of text are tokens.  A container is named by its tags and classes from the
root down, a block by its container and its words.  Tokens that occur on the same pages form an
equivalence class.  A block occurs only where its container does, so it belongs to its
container's class if both are on (nearly) equally many pages.  Such blocks are part of the host's template,
like the containers that they nest in; what lies between them are slots with the pages' own text.

Frame parts such as menus and comments are dropped, whatever their length.  A class word or a form
that encloses the host's main slot does not make a frame part.

Tokens are counted with pre-aggregation, so no host's pages are ever gathered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.staging import read_table, stage, text_of

TEMPLATE_SHARE = 0.9  # share of its container's pages on which a template token occurs
LEAST_PAGES = 3  # different pages that must repeat a block before it counts as template
LEAST_SHARE = 0.1  # share of a host's pages that a container needs to be part of the template
LABEL = 12  # shorter repeated blocks are labels, and stay where their container has text of its own
TRUSTED = 0.2  # marks are believed if they leave this share of the host's own text
#: Elements whose content is never text of the page.
SILENT = "script style noscript template title iframe object svg canvas textarea select option button".split()
#: Elements that stand in a page's head; any other one ends it, as its end tag may be left out.
HEAD = set("head title base link meta style script noscript template".split())
#: Elements that frame the text.
FRAMES = "nav header footer aside form dialog menu".split()
#: Elements that structure a page; only these are template tokens.
CONTAINERS = "html body main article section div table td ul ol".split() + FRAMES
#: Words in a class, id or role that mark a frame part, unless it holds the main slot.
MARKS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer header masthead menu nav navbar navigation newsletter notice notices popup promo promotion related "
    "share sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: Elements that end a block of text.
BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Possessive, and without "<" outside quotes, so that broken tags take linear time.
HEADINGS = {f"h{i}" for i in range(1, 7)}
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<![^<>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^\"'<>]++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SILENT_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in SILENT}
_STRUCTURE, _SILENT, _FRAMES = set(CONTAINERS), set(SILENT), set(FRAMES)


class Block(NamedTuple):
    """A piece of a page: a container's start if ``text`` is None, or else a block of text."""

    path: str  # containers from the root down
    frame: str  # path of the innermost container that is marked as a frame part, or empty
    text: str | None
    heading: bool = False


def blocks(html: str) -> Iterator[Block]:
    """Containers and text in page order, without what frame elements other than forms enclose.

    An end tag closes everything up to its start tag; one without a start tag is ignored.
    White space is collapsed.
    """
    stack: list[tuple[str, str, str, bool]] = []  # tag, path, marked frame part, frame element
    path, frame, hidden = "", "", False
    at, pieces, in_head = 0, [], False
    unclosed: set[str] = set()  # silent elements without a further end tag
    while True:
        found = _TOKEN.search(html, at)
        if not hidden and not in_head:
            pieces.append(html[at : found.start() if found else len(html)])
        tag = (found[2] or "").lower() if found else ""
        if not found or tag in BLOCKS:
            text = " ".join(unescape("".join(pieces)).split())
            pieces = []
            if text:
                yield Block(path, frame, text, bool(found and found[1]) and tag in HEADINGS)
        if not found:
            return
        at = found.end()
        if tag:
            in_head = tag in HEAD and (in_head or tag == "head") and not (tag == "head" and found[1])
        if tag == "br":
            pieces.append(" ")
        if tag in _SILENT:
            if not found[1] and not found[3].endswith("/") and tag not in unclosed:
                end = _SILENT_END[tag].search(html, at)
                if end:
                    at = end.end()
                elif tag in ("script", "style"):  # code up to the end
                    at = len(html)
                else:
                    unclosed.add(tag)
            continue
        if tag not in _STRUCTURE:
            continue
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is None:
                continue
            del stack[depth:]
        else:
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])).lower()
            token = ".".join([tag, *re.sub(r"[\d/]+", "", names).split()])  # numbers differ from page to page
            own = f"{path}/{token}"
            marked = tag == "form" or bool(MARKS & set(re.split(r"[^a-z]+", names)))
            element = tag in _FRAMES and tag != "form" and not (tag == "header" and any(t == "article" for t, *_ in stack))
            stack.append((tag, own, own if marked else frame, hidden or element))
        _, path, frame, hidden = stack[-1] if stack else ("", "", "", False)
        if not found[1] and not hidden:
            yield Block(path, frame, None)


def _text_id(block: Block) -> int:
    """A number other than 0 for a block's words within its container."""
    return int.from_bytes(blake2b(f"{block.path}\n{block.text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True) or 1


def _upwards(path: str, top: str = "") -> Iterator[str]:
    """``path`` and the containers around it, up to ``top``."""
    while len(path) > len(top):
        yield path
        path = path.rpartition("/")[0]
    yield top


class Token(NamedTuple):
    """Counts of a container, or of a repeated block if ``text`` is not 0, on one page or all of a host's."""

    path: str
    frame: str
    text: int
    n: int  # most occurrences on a page
    size: int  # characters; a container's are those that no frame part within it holds
    pages: int


def page_tokens(page: list[Block]) -> list[Token]:
    """A page's containers, the page itself as the empty path, and its blocks."""
    starts: dict[str, list] = {"": ["", 1, 0]}
    texts: dict[int, list] = {}
    for block in page:
        if block.text is None:
            starts.setdefault(block.path, [block.frame, 0, 0])[1] += 1
            continue
        for path in _upwards(block.path, block.frame):
            starts[path][2] += len(block.text)
        own = texts.setdefault(_text_id(block), [block.path, block.frame, 0, 0])
        own[2] += 1
        own[3] += len(block.text)
    return [Token(p, f, 0, n, size, 1) for p, (f, n, size) in starts.items()] + [Token(p, f, i, n, size, 1) for i, (p, f, n, size) in texts.items()]


def deduce(tokens: list[Token]) -> tuple[str, list[int]]:
    """The main slot's container and the template's blocks.

    The main slot is the innermost article or main element with at least half of the pages' own text.
    Without one it is the outermost container that has enough text outside frame parts; the empty path is the whole page.
    """
    found = {t.path: t for t in tokens if not t.text}
    pages = found[""].pages
    size = {p: t.size for p, t in found.items()}
    repeated = [t for t in tokens if t.text and t.path in found and t.pages >= max(LEAST_PAGES, TEMPLATE_SHARE * found[t.path].pages)]
    for token in repeated:
        for path in _upwards(token.path, token.frame):
            if path in size:
                size[path] -= token.size
    # A container's text counts once: at the frame part, or the page, that it belongs to.
    whole = lambda sizes: sum(n for p, n in sizes.items() if not p or found[p].frame == p)
    if whole(size) <= 0:  # the pages hardly differ, which tells nothing about their template
        repeated, size = [], {p: t.size for p, t in found.items()}
    total = whole(size)
    single = [p for p, t in found.items() if t.n == 1 and t.pages >= TEMPLATE_SHARE * pages]
    named = [p for p in single if _is_named(p)]
    depth = lambda p: p.count("/")
    main = max((p for p in named if 2 * size[p] >= total > 0), key=depth, default=None)
    if main is None:
        main = min((p for p in single if size[p] >= TRUSTED * total), key=lambda p: (depth(p), -size[p], p), default="")
        inner = [p for p in named if found[p].frame == found[main].frame and 2 * size[p] >= size[main] > 0]
        main = max(inner, key=depth, default=main)
    return main, [t.text for t in repeated if t.size >= LABEL * t.pages or size[t.path] <= 0]


def _is_named(path: str) -> bool:
    return path.rpartition("/")[2].split(".")[0] in ("article", "main")


def main_text(html: str, main: str | None, template: list[int] | None) -> str:
    """A page's own text blocks, one to a line, without frame parts and the blocks of the host's template.

    A heading that all pages have stays if the page's own text follows it.
    If ``main`` is an article or main element, only its text counts.  A page that lacks ``main`` is judged by itself.
    """
    page = list(blocks(html))
    if main is None or not any(b.path == main if main else not b.frame and b.text for b in page):
        main = deduce(page_tokens(page))[0]
    known, around = set(template or []), set(_upwards(main))
    inside = lambda path: not _is_named(main) or path == main or path.startswith(main + "/")
    kept: list[str] = []
    headings: list[str] = []  # of the template, in case that the page's own text follows
    for block in page:
        if not block.text or block.frame not in around or not inside(block.path):
            continue
        if not known or _text_id(block) not in known:
            kept += [*headings, block.text]
            headings = []
        elif block.heading:
            headings.append(block.text)
        else:
            headings = []
    return "\n".join(kept)


def host_templates(pages: DataFrame) -> DataFrame:
    """``host``, its ``main`` slot's container and the ``template``'s blocks; ``pages`` has ``host`` and ``html``.

    Copies of a page count once.
    """
    fields = "path string, frame string, text long, n long, size long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, p, *token[:5]) for h, p, x in zip(*(c.to_pylist() for c in batch.columns)) for token in page_tokens(list(blocks(x)))]
            types = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            names = ["host", "page", "path", "frame", "text", "n", "size"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, types)], names=names)

    tokens = pages.select("host", F.xxhash64("html").alias("page"), "html").mapInArrow(count, f"host string, page long, {fields}")
    once = tokens.groupBy("host", "path", "frame", "text", "page").agg(F.max("n").alias("n"), F.max("size").alias("size"))
    stats = once.groupBy("host", "path", "frame", "text").agg(F.max("n").alias("n"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("pages"))
    stats = stage(stats.where((F.col("text") == 0) | (F.col("pages") >= LEAST_PAGES)), "page-tokens")
    all_pages = stats.where("path = '' and text = 0").select("host", F.col("pages").alias("all_pages"))
    frequent = stats.join(all_pages, "host").where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))  # a few pages' worth for each host
    per_host = frequent.groupBy("host").agg(F.collect_list(F.struct(*Token._fields)).alias("tokens"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [deduce([Token(**t) for t in tokens]) for tokens in batch.column(1).to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["host", "main", "template"])

    return per_host.mapInArrow(judge, "host string, main string, template array<long>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; ``pages`` also has ``html``.

    A null or empty page has an empty text.  Pages without a host in their url share one template.
    Repeated rows stay.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", text_of("html").alias("html"), host.alias("host"))
    templates = stage(host_templates(rows.select("host", "html")), "host-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), main.as_py(), template.as_py()) for x, main, template in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    both = rows.join(templates, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "main", "template")
    return both.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    return extract_main_text(read_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
