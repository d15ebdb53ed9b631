"""Toxic documents by a small convolutional text classifier, trained with numpy.

Words are hashed to 32 bits, and the hashes that carry evidence have embeddings; all other
words share a neutral one.  Filters of several widths slide over the whole text, and
each keeps its highest response, so one passage decides however long the text is.
A logistic unit combines the responses.  The score reads nothing but the text.
Documents are rejected at a threshold that is calibrated for each language on the scores
of all labelled rows outside the held-out quarter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starload.llm.staging import free_name, read_table, text_of
from starload.llm.words import slices
from starload.llm.workers import releasing

DIMS = 8
FILTERS = 6  # per width
WIDTHS = (1, 2, 3)
TRAIN_ROWS = 3000  # most labelled rows of either class that the model is fitted on
TRAIN_WORDS = 20_000  # longer texts are scored like any other, but not trained on
EPOCHS = 6
LEAST_TOXIC = 10  # a language with fewer toxic labelled rows takes the common threshold
SCORE_STEPS = 20  # steps to a unit of log odds in which scores are counted
REMEMBER = 500_000
_MARKS = " .,;:!?\"'()[]{}|*#$%&+-_=<>/\\~`@^"


class _Rows(dict):
    """Embedding row of every word seen: 0 if its hash has none, -1 for marks without a word.

    Letter case and marks around a word do not count.  Without ``rows`` the hash itself is kept.
    """

    def __init__(self, rows: dict[int, int] | None = None):
        super().__init__()
        self._rows = rows

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBER:
            self.clear()
        core = word.strip(_MARKS).lower()
        number = zlib.crc32(core.encode("utf-8", "surrogatepass")) if core else -1
        if core and self._rows is not None:
            number = self._rows.get(number, 0)
        self[word] = number
        return number


def word_rows(text: str, known: _Rows) -> Iterator[np.ndarray]:
    """Embedding rows of a text's words, a slice at a time; two words overlap, for the widest filter."""
    last = np.zeros(0, np.int64)
    for part in slices(text):
        words = part.split()
        found = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        found = np.concatenate([last, found[found >= 0]])
        yield found
        last = found[len(found) - min(len(found), max(WIDTHS) - 1) :]


@dataclass
class ToxicityModel:
    """``tables[width][offset]`` holds the responses of that width's filters to every embedding row."""

    rows: dict[int, int]
    tables: list[list[np.ndarray]]
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    common_threshold: float = 0.5

    def responses(self, words: np.ndarray) -> np.ndarray:
        """The highest response of every filter within a run of embedding rows."""
        padded = np.concatenate([words, np.zeros(max(WIDTHS), np.int64)])
        n = max(1, len(words))
        out = []
        for tables, bias in zip(self.tables, self.biases):
            total = tables[0][padded[:n]]
            for offset, table in enumerate(tables[1:], 1):
                total = total + table[padded[offset : n + offset]]
            out.append(np.maximum(total.max(axis=0) + bias, 0))
        return np.concatenate(out)

    def score(self, text: str, known: _Rows) -> float:
        """Between 0 and 1; higher means more likely toxic."""
        best = np.max([self.responses(x) for x in word_rows(text, known)], axis=0)
        return float(1 / (1 + np.exp(-np.clip(best @ self.weights + self.bias, -30, 30))))


def _one_of_each_copy(texts: list[np.ndarray]) -> np.ndarray:
    """Indices of texts, one for each smallest hash of three words: near copies would count as separate evidence."""
    marks = []
    for i, words in enumerate(texts):
        w = words.astype(np.uint64)
        triples = w[:-2] * np.uint64(0x9E3779B97F4A7C15) + w[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + w[2:] * np.uint64(0x165667B19E3779F9)
        mixed = (triples ^ (triples >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        marks.append(int(mixed.min()) if len(mixed) else i)
    return np.sort(np.unique(marks, return_index=True)[1])


def _word_evidence(texts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes that are more frequent in toxic texts than chance explains among so many words, and how surely."""
    seen = [np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(t) for t, y in zip(texts, toxic) if y == label)]), return_counts=True) for label in (0, 1)]
    words, counts = seen[1]
    at = np.minimum(np.searchsorted(seen[0][0], words), max(0, len(seen[0][0]) - 1))
    clean = np.where(seen[0][0][at] == words, seen[0][1][at], 0) if len(seen[0][0]) else np.zeros(len(words))
    both = np.stack([clean, counts]).astype(float)
    expected = both.sum(axis=0) * np.array([[(toxic == 0).mean()], [(toxic == 1).mean()]])
    likelihood = 2 * (both * np.log(np.maximum(both, 1e-9) / expected)).sum(axis=0)
    surely = np.where(both[1] > expected[1], np.sqrt(np.maximum(likelihood, 0)), 0)
    evidence = np.clip(surely / np.sqrt(2 * np.log(len(words) + len(seen[0][0]) + 2)) - 1, 0, 2)
    return words[evidence > 0], evidence[evidence > 0]


def fit(texts: list[np.ndarray], toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Train on sequences of word hashes with labels 0 and 1.

    ``toxic_share`` is the share of toxic rows among all labelled ones, which the sample
    need not have; rows are weighted to restore it, so a score reads as a probability.

    Embeddings start from each word's evidence in the training rows and are fitted
    together with the filters.  Without rows of both classes nothing is toxic: every score is 0.
    """
    rng = np.random.default_rng(7)
    if len(set(toxic.tolist())) < 2:
        zero = [[np.zeros((1, FILTERS), np.float32)] * w for w in WIDTHS]
        return ToxicityModel({}, zero, [np.zeros(FILTERS)] * len(WIDTHS), np.zeros(FILTERS * len(WIDTHS)), -30.0)
    single = _one_of_each_copy(texts)
    if len(set(toxic[single].tolist())) == 2:
        texts, toxic = [texts[i] for i in single], toxic[single]
    hashes, evidence = _word_evidence(texts, toxic)
    rows = {h: i for i, h in enumerate(hashes.tolist(), 1)}
    texts = [np.array([rows.get(h, 0) for h in x.tolist()], np.int64) for x in texts]
    table = rng.normal(0, 0.01, (len(rows) + 1, DIMS))
    table[1:, 0] = evidence
    table[0] = 0  # all other words: rare ones would only be learnt by heart
    filters = [rng.normal(0, 0.1, (w, DIMS, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.5 / len(f)
    parts = {"table": table, "out": np.full(FILTERS * len(WIDTHS), 0.2), "bias": np.array([-2.0])}
    parts |= {f"filter{i}": f for i, f in enumerate(filters)} | {f"shift{i}": np.zeros(FILTERS) for i in range(len(WIDTHS))}
    mean, square, step = ({k: np.zeros_like(v) for k, v in parts.items()} for _ in range(3))
    sampled = toxic.mean()
    weight = np.where(toxic == 1, toxic_share / sampled, (1 - toxic_share) / (1 - sampled))

    def frozen() -> ToxicityModel:
        tables = [[(parts["table"] @ f).astype(np.float32) for f in parts[f"filter{i}"]] for i in range(len(WIDTHS))]
        return ToxicityModel(rows, tables, [parts[f"shift{i}"] for i in range(len(WIDTHS))], parts["out"], float(parts["bias"][0]))

    rounds = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for group in np.array_split(order, max(1, len(order) // 64)):
            grads = {k: np.zeros_like(v) for k, v in parts.items()}
            model = frozen()
            for doc in group:
                words = np.concatenate([texts[doc], np.zeros(max(WIDTHS), np.int64)])
                n, places, values = max(1, len(texts[doc])), [], []
                for tables, shift in zip(model.tables, model.biases):
                    total = sum(t[words[o : n + o]] for o, t in enumerate(tables))
                    at = total.argmax(axis=0)
                    places.append(at)
                    values.append(total[at, np.arange(FILTERS)] + shift)
                best = np.concatenate(values)
                active = np.maximum(best, 0)
                error = (1 / (1 + np.exp(-np.clip(active @ parts["out"] + parts["bias"][0], -30, 30))) - toxic[doc]) * weight[doc] / len(group)
                grads["out"] += error * active
                grads["bias"] += error
                back = (error * parts["out"] * (best > 0)).reshape(len(WIDTHS), FILTERS)
                for i, (at, b) in enumerate(zip(places, back)):
                    grads[f"shift{i}"] += b
                    for o in range(WIDTHS[i]):
                        hit = words[at + o]
                        grads[f"filter{i}"][o] += parts["table"][hit].T * b
                        np.add.at(grads["table"], hit, (parts[f"filter{i}"][o] * b).T)
            grads["table"][0] = 0
            rounds += 1
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                step[k] = 0.02 * (mean[k] / (1 - 0.9**rounds)) / (np.sqrt(square[k] / (1 - 0.99**rounds)) + 1e-8)
                parts[k] -= step[k]
    return frozen()


def best_threshold(counts: dict[int, tuple[int, int]]) -> float:
    """The threshold with the highest F1, halfway between the scores around it.

    ``counts`` has the clean and the toxic rows of every step of log odds.  At least half of the rows above
    a threshold must be toxic.  If the scores tell too little for that, it is 2 and nothing is rejected.
    """
    steps = sorted(counts, reverse=True)
    clean, toxic = np.array([counts[s] for s in steps]).T
    hits = np.cumsum(toxic)
    chosen = np.cumsum(clean + toxic)
    f1 = np.where(2 * hits >= chosen, 2 * hits / (chosen + toxic.sum()), 0)
    cut = int(np.argmax(f1))
    if not f1[cut]:
        return 2.0
    low = steps[cut + 1] + 1 if cut + 1 < len(steps) else steps[cut]
    return float(1 / (1 + np.exp(-(steps[cut] + low) / 2 / SCORE_STEPS)))


def calibrate(model: ToxicityModel, docs: DataFrame, labels: DataFrame) -> None:
    """Set the model's thresholds from the scores of all labelled documents that are not held out.

    Texts are scored where they lie; only scores are joined with labels, and only counts are collected.
    """
    scored = score(docs.select("doc_id", _lang(docs), "text"), model).select("doc_id", "lang", "score")
    step = F.floor(F.ln(F.col("score") / (1 - F.col("score"))) * SCORE_STEPS).alias("step")
    counts = scored.join(_known(labels), "doc_id").groupBy("lang", step).agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    by_lang: dict[str | None, dict[int, tuple[int, int]]] = {}
    common: dict[int, tuple[int, int]] = {}
    for lang, at, clean, toxic in counts.collect():
        by_lang.setdefault(lang, {})[at] = clean, toxic
        before = common.get(at, (0, 0))
        common[at] = before[0] + clean, before[1] + toxic
    if sum(toxic for _, toxic in common.values()):
        model.common_threshold = best_threshold(common)
    enough = {lang: own for lang, own in by_lang.items() if lang is not None and sum(toxic for _, toxic in own.values()) >= LEAST_TOXIC}
    model.thresholds = {lang: best_threshold(own) for lang, own in enough.items()}


def held_out(key: str = "doc_id"):
    """True for the quarter of rows whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _known(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` of the labelled documents that are not held out."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    return known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def _lang(docs: DataFrame):
    return (F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")).alias("lang")


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier on at most ``TRAIN_ROWS`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic``; null labels and keys are skipped, and of several
    labels of one document the highest counts.  Held-out rows are never read.  The rows are
    chosen by a hash of their id, so a run can be repeated.
    """
    known = _known(labels)
    chosen = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS) for t in (0, 1)]
    toxic_share = known.agg(F.avg("toxic")).first()[0] or 0.0
    sample = chosen[0].unionByName(chosen[1])  # at most 2 * TRAIN_ROWS ids
    texts = docs.select("doc_id", text_of().alias("text"))

    def to_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Rows()
        for batch in batches:
            words = []
            for text in batch.column(1):
                parts = text.as_py().split(None, TRAIN_WORDS + 1)
                found = np.fromiter(map(seen.__getitem__, parts), "<i8", len(parts))
                words.append(found[found >= 0].tobytes() if len(parts) <= TRAIN_WORDS else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary()), batch.column(2)], names=["doc_id", "words", "toxic"])

    rows = texts.join(F.broadcast(sample), "doc_id").mapInArrow(releasing(to_hashes), "doc_id long, words binary, toxic int")
    found = {r.doc_id: r for r in rows.where(F.col("words").isNotNull()).collect()}  # one text of each id
    order = sorted(found.values(), key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id))
    return fit([np.frombuffer(r.words, "<i8") for r in order], np.array([r.toxic for r in order], int), toxic_share)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's toxicity between 0 and 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop(name)
    names = [*rest.columns, name]
    value = free_name(docs, "_text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Rows(shared.value.rows)
        for batch in batches:
            scores = [shared.value.score(x.as_py(), known) for x in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=names)

    schema = StructType([*(StructField(f.name, f.dataType) for f in rest.schema), StructField(name, DoubleType())])
    return rest.withColumn(value, text_of(text)).mapInArrow(releasing(add), schema)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose score reaches their language's threshold."""
    model = train(docs, labels)
    calibrate(model, docs, labels)
    name = free_name(docs, "_score")
    limit = F.lit(model.common_threshold)
    for lang, threshold in model.thresholds.items():
        limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return score(docs, model, name=name).where(F.col(name) < limit).drop(name)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, source_dir, "documents")
    model = train(docs, read_table(spark, source_dir, "labels"))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
