"""Benchmark questions inside documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders, other
words lose case and marks.  A capitalised word that opens a sentence may be a name or not,
so it is read both ways.  Windows of five template words are hashed and joined with
those of the benchmark.  A run of matching windows counts only if its slots are
consistent: wherever the question repeats a name or unit, the document must repeat one too,
and different values stay different.  Equal numbers may become different ones.  A document is contaminated by an item if at
least 80% of the item's windows are found that way.

The benchmark is the query set: it is broadcast in blocks of bounded size, and every
block is joined with all documents where they lie.  Nothing is shuffled.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starload.llm.staging import free_name, read_table, text_of
from starload.llm.words import slices
from starload.llm.workers import releasing

WINDOW = 5
SHARE = 0.8
BLOCK_WORDS = 2_000_000  # benchmark words that are broadcast at a time, or one item
REMEMBER = 500_000
#: Units of measurement and money that become a placeholder.
UNITS = set(
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg lb lbs pound pounds oz ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week "
    "weeks month months year years mph kmh c f k celsius fahrenheit kelvin percent usd eur gbp dollar dollars euro euros "
    "cent cents w kw watt watts v volt volts hz khz mhz ghz kb mb gb tb".split()
)
#: Number words that count as numbers.
NUMBER_WORDS = set(
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety".split()
)
_NUMBER = re.compile(r"\d+(?:[.,:/]\d+)*")
_GLUED = re.compile(r"(?<=\d)(?=[^\W\d_])")  # between a number and its unit
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_ALL = np.arange(1 << WINDOW)
_SUBSETS = ((_ALL[None, :] & ~_ALL[:, None]) == 0) & (_ALL > 0)  # whether the second set of a window's words lies within the first
_CHOSEN = ((_ALL[:, None] >> np.arange(WINDOW)) & 1).astype(np.uint64) * _MULTIPLIERS


def _hash(word: str) -> int:
    return xxh64_intdigest(word.encode("utf-8", "surrogatepass"))


_KINDS = {kind: _hash(f"<{kind}>") for kind in ("number", "name", "unit")}


class _Codes(dict):
    """Numbers words; ``facts`` has each one's value, its template as a plain word, elsewhere than at a sentence's start and after a number, and two flags."""

    def __init__(self) -> None:
        super().__init__()
        self._facts = array("Q")

    def facts(self, codes: np.ndarray) -> np.ndarray:
        return np.frombuffer(self._facts, np.uint64).reshape(-1, 5)[codes] if len(codes) else np.zeros((0, 5), np.uint64)

    def __missing__(self, word: str) -> int:
        mark = not word[-1].isalnum()
        core = word[:-1] if mark else word
        letters = core.isalpha()
        if not letters:
            core = _EDGES.sub("", word)
        plain = core if core.islower() else core.lower()
        value = _hash(plain) if core else 0
        start = inside = counted = value
        if plain in NUMBER_WORDS or (not letters and _NUMBER.fullmatch(core)):
            start = inside = counted = _KINDS["number"]
        elif plain in UNITS:
            counted = _KINDS["unit"]
            if len(core) > 1:
                start = inside = counted
        elif plain is not core and len(core) > 1 and core[0].isupper() and core[1:].islower():
            inside = counted = _KINDS["name"]
        number = len(self)
        self._facts.extend((value, start, inside, counted, (mark and word[-1] in ".!?:") + 2 * (not letters and bool(_GLUED.search(word)))))
        self[word] = number
        return number


class Templates:
    """Turns texts into arrays of template words; remembers the words it has seen."""

    def __init__(self) -> None:
        self._known = _Codes()

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template words of a text and, in the same places, their other readings and the hashes of the words themselves.

        The other reading differs only for a capitalised word that opens a sentence: there it is a plain word.
        """
        templates, others, values, ended, counts = [], [], [], True, False
        for part in slices(text):
            if len(self._known) > REMEMBER:
                self._known = _Codes()
            words = part.split()
            codes = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
            if (self._known.facts(codes)[:, 4] > 1).any():  # a number with its unit: two words
                words = _GLUED.sub(" ", part).split()
                codes = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
            if not len(codes):
                continue
            value, start, inside, counted, flags = self._known.facts(codes).T
            ends = flags % 2 > 0
            first = np.concatenate([[ended], ends[:-1]])
            numbers = (inside == _KINDS["number"]) & ~ends
            template = np.where(np.concatenate([[counts], numbers[:-1]]), counted, inside)
            ended, counts = bool(ends[-1]), bool(numbers[-1])
            kept = value > 0
            templates.append(template[kept])
            others.append(np.where(first, start, template)[kept])
            values.append(value[kept])
        empty = np.zeros(0, np.uint64)
        return np.concatenate([empty, *templates]), np.concatenate([empty, *others]), np.concatenate([empty, *values])


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    n = len(words) - size + 1
    total = np.zeros(max(0, n), np.uint64)
    for i in range(size if n > 0 else 0):
        total += words[i : i + n] * _MULTIPLIERS[i]
    return total


def _readings(words: np.ndarray, others: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows in every combination of readings, and the windows' places."""
    base = _windows(words, size)
    change = others - words
    differs = (change != 0).astype(np.uint8)
    which = np.zeros(len(base), np.uint8)  # the words of a window with two readings, as bits
    for i in range(size if len(base) else 0):
        which |= differs[i : i + len(base)] << i
    hit = np.flatnonzero(which)
    row, subset = np.nonzero(_SUBSETS[which[hit]])
    at = hit[row]
    other = base[at] + (change[at[:, None] + np.arange(size)] * _CHOSEN[subset, :size]).sum(axis=1, dtype=np.uint64)
    return np.concatenate([base, other]), np.concatenate([np.arange(len(base)), at])


class Benchmark:
    """Template windows of a block of benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]]):
        reader = Templates()
        self.items = [(item, *reader.read(text)) for item, text in items]
        self.tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self._seen: dict[int, np.ndarray] = {}
        sizes = [min(WINDOW, len(t)) for _, t, _, _ in self.items]
        self.counts = [len(t) - size + 1 for (_, t, _, _), size in zip(self.items, sizes)]
        for size in sorted(set(sizes) - {0}):
            own = [i for i, s in enumerate(sizes) if s == size]
            hashes, places = zip(*(_readings(*self.items[i][1:3], size) for i in own))
            flat, place = np.concatenate(hashes), np.concatenate(places)
            item = np.repeat(own, [len(h) for h in hashes])
            order = np.argsort(flat, kind="stable")
            self.tables[size] = flat[order], item[order], place[order]
            self._seen[size] = np.zeros(1 << 22, bool)  # a quick look by the hash's upper bits
            self._seen[size][flat >> np.uint64(42)] = True
        self._words = np.zeros(1 << 22, bool)  # the same for single words
        for _, *readings, _ in self.items:
            for words in readings:
                self._words[words >> np.uint64(42)] = True

    def matches(self, templates: np.ndarray, others: np.ndarray, values: np.ndarray) -> list[tuple[int, float]]:
        """Items contained in a text, each with the share of its windows that was found."""
        found = []
        # A second reading that no item has can match nothing, so it needs no windows.
        second = np.flatnonzero(others != templates)
        second = second[self._words[others[second] >> np.uint64(42)]]
        likely = templates.copy()
        likely[second] = others[second]
        others = likely
        for size, (hashes, items, places) in self.tables.items():
            own, window = _readings(templates, others, size)
            at = np.flatnonzero(self._seen[size][own >> np.uint64(42)])
            low, high = np.searchsorted(hashes, own[at]), np.searchsorted(hashes, own[at], "right")
            at, low, high = window[at[high > low]], low[high > low], high[high > low]
            if not len(at):
                continue
            runs = high - low
            entry = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(low, runs)
            where = np.repeat(at, runs)
            order = np.argsort(items[entry], kind="stable")
            entry, where = entry[order], where[order]
            hit, starts = np.unique(items[entry], return_index=True)
            for item, a, b in zip(hit.tolist(), starts, [*starts[1:], len(entry)]):
                if len(np.unique(places[entry[a:b]])) < SHARE * self.counts[item]:
                    continue
                share = self._consistent(item, size, places[entry[a:b]], where[a:b], values) / self.counts[item]
                if share >= SHARE:
                    found.append((self.items[item][0], share))
        return found

    def _consistent(self, item: int, size: int, places: np.ndarray, where: np.ndarray, values: np.ndarray) -> int:
        """Windows of an item found in runs whose slots map its values one to one."""
        _, item_templates, _, item_values = self.items[item]
        shift, good = where - places, set()
        order = np.argsort(shift, kind="stable")
        for run in np.split(order, np.flatnonzero(np.diff(shift[order])) + 1):
            covered = np.unique(places[run][:, None] + np.arange(size))
            slots = covered[np.isin(item_templates[covered], list(_KINDS.values()))]
            own, there = item_values[slots], values[slots + shift[run[0]]]
            lasting = item_templates[slots] != _KINDS["number"]
            pairs, names = set(zip(own.tolist(), there.tolist())), set(zip(own[lasting].tolist(), there[lasting].tolist()))
            if len({b for _, b in pairs}) == len(pairs) and len({a for a, _ in names}) == len(names):
                good.update(places[run].tolist())
        return len(good)


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[Benchmark]:
    """The benchmark in blocks that are safe to broadcast; at least one, which may be empty."""
    group: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.select(F.col(item), text_of(text)).toLocalIterator():
        group.append((row[0], row[1]))
        size += row[1].count(" ") + 1
        if size >= BLOCK_WORDS:
            yield Benchmark(group)
            group, size = [], 0
    yield Benchmark(group)


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``key``, ``item`` and ``share`` for every benchmark item that a document contains.

    ``share`` is the share of the item's windows found, 0.8 or more.  Items shorter than five words
    must occur whole; items and documents without words match nothing.  Repeated rows
    of either table give repeated rows.
    """
    names = [key, item, "share"]
    rows = docs.select(F.col(key).cast("long"), text_of(text))

    def search(shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = Templates()
            for batch in batches:
                out = [(k, i, s) for k, t in zip(batch.column(0).to_pylist(), batch.column(1)) for i, s in shared.value.matches(*reader.read(t.as_py()))]
                columns = list(zip(*out)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=names)

        return rows.mapInArrow(releasing(run), f"`{key}` long, `{item}` long, share double")

    found = None
    for block in _blocks(benchmark, item, item_text):
        part = search(docs.sparkSession.sparkContext.broadcast(block))
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a benchmark item."""
    value = free_name(docs, "_text")
    schema, names = docs.schema, docs.columns

    def clean(rows: DataFrame, shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = Templates()
            for batch in batches:
                keep = pa.array([not shared.value.matches(*reader.read(t.as_py())) for t in batch.columns[-1]], pa.bool_())
                yield pa.RecordBatch.from_arrays(batch.columns[:-1], names=names).filter(keep)

        return rows.withColumn(value, text_of(text)).mapInArrow(releasing(run), schema)

    for block in _blocks(benchmark, item, item_text):
        docs = clean(docs, docs.sparkSession.sparkContext.broadcast(block))
    return docs


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it that was found."""
    return contaminated_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
