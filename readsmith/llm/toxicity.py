"""Judge how toxic texts are with a factorization machine.

A text is described by its hashed terms and how dense they are: its words, and their first letters,
by which compounds and inflected words count as well.  Every term has a weight and a short vector.  The
score adds up the weights and the products of each two terms' vectors, so that words which are harmless
alone, such as an insult and the name of a group, can weigh heavily together.

Only terms that are found, or are dense, clearly more often in toxic texts enter the model.  They are found and
marked in parallel, and one task fits the model to a bounded number of short lists of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readsmith.llm.words import WordReader, slices
from readsmith.tables import checkpointed

#: Labelled texts that the model learns from at most, chosen by a hash of their id.
SAMPLE = 20_000
#: Terms of the model at most.
TERMS = 4096
#: How many times as often toxic texts hold a term, or hold it densely, with a certainty of three standard errors.
LIFT = 1.5
#: Beginnings of words that are terms, in bytes.
BEGINNINGS = (4, 5, 6, 7)
#: A term of this density is dense in a text.
DENSE = 1.0
#: What finding a term at all counts, in percent, and the most that any density counts.
FOUND, MOST = 0.2, 3.0
FACTORS = 8
EPOCHS = 30
_BATCH = 128
_COUNTS = ("toxic", "other", "toxic_dense", "other_dense")  # texts that hold a term, or hold it densely


def terms(column: pa.Array, reader: WordReader) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of every word and every beginning of a word; the words of each text."""
    words = reader.read(column)
    docs, hashes = [words.doc], [words.hash]
    for n in BEGINNINGS:
        longer = words.end - words.start > n
        docs.append(words.doc[longer])
        hashes.append(reader.hashes(words.data, words.start[longer], words.start[longer] + n))
    return np.concatenate(docs), np.concatenate(hashes).view(np.int64), words.count


def density(times: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``FOUND`` and the percentage of ``words`` that a term makes up; less in short texts, where a single word says little."""
    return np.minimum(FOUND + 100 * times / (words + 50), MOST)


class TermFinder:
    """Finds a model's terms in texts."""

    def __init__(self, known: np.ndarray):
        self._known, self._reader = known, WordReader()  # sorted
        self._maybe = np.zeros(1 << 20, dtype=bool)  # most other terms are ruled out by their lowest bits
        self._maybe[known & (len(self._maybe) - 1)] = True

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, place in the model and density of each text's distinct terms, text by text."""
        doc, h, words = terms(column, self._reader)
        near = self._maybe[h & (len(self._maybe) - 1)]
        doc, h = doc[near], h[near]
        at = np.searchsorted(self._known, h)
        there = at < len(self._known)
        there[there] = self._known[at[there]] == h[there]
        pairs, times = np.unique(doc[there] * TERMS + at[there], return_counts=True)
        return pairs // TERMS, pairs % TERMS, density(times, words[pairs // TERMS])


def telling_terms(texts: DataFrame) -> np.ndarray:
    """Hashes of up to ``TERMS`` terms that tell the toxic ones of ``texts`` (``text``, ``label``) from the others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in slices(batches, "text"):
            doc, h, words = terms(batch.column("text"), reader)
            order = np.lexsort((h, doc))
            doc, h = doc[order], h[order]
            first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (h[1:] != h[:-1]))[:len(h)])
            dense = density(np.diff(np.append(first, len(h))), words[doc[first]]) >= DENSE
            found, at = np.unique(h[first], return_inverse=True)
            toxic = batch.column("label").to_numpy()[doc[first]] == 1
            counts = [np.bincount(at[rows], minlength=len(found)) for rows in (toxic, ~toxic, toxic & dense, ~toxic & dense)]
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts)], names=["term", *_COUNTS])

    size = texts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).first()
    if not size["toxic"] or not size["other"]:
        return np.zeros(0, np.int64)
    counts = texts.select("text", "label").mapInArrow(count, "term long, " + ", ".join(f"{c} long" for c in _COUNTS)).groupBy("term").agg(
        *((F.sum(c) + 0.5).alias(c) for c in _COUNTS))

    def surely(toxic: str, other: str) -> Column:
        return F.log(F.col(toxic) / F.col(other)) - float(np.log(size["toxic"] / size["other"])) - 3 * F.sqrt(1 / F.col(toxic) + 1 / F.col(other))

    rows = counts.select("term", F.greatest(surely("toxic", "other"), surely("toxic_dense", "other_dense")).alias("surely")).where(F.col("surely") >= float(np.log(LIFT))).orderBy(F.col("surely").desc(), "term").limit(TERMS).collect()
    return np.sort(np.array([r["term"] for r in rows], dtype=np.int64))


def margins(intercept: float, weight: np.ndarray, factors: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The machine's value for each row of ``values``, a matrix of texts and terms."""
    together = (values @ factors) ** 2 - values ** 2 @ factors ** 2
    return intercept + values @ weight + together.sum(axis=1) / 2


def fit(rows: list[np.ndarray], densities: list[np.ndarray], labels: np.ndarray, size: int, seed: int = 0) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, weights and vectors of ``size`` terms, fitted by logistic loss to each text's terms, their densities and its 0/1 label."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = [np.array([np.log(share / (1 - share))]), np.zeros(size), rng.normal(0, 0.1, (size, FACTORS))]
    past = [np.full_like(x, 1e-2) for x in model]
    for _ in range(EPOCHS if size else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), _BATCH):
            some = order[at:at + _BATCH]
            values = np.zeros((len(some), size))
            for row, i in enumerate(some.tolist()):
                values[row, rows[i]] = densities[i]
            _, weight, factors = model
            p = 1 / (1 + np.exp(-np.clip(margins(model[0][0], weight, factors, values), -30, 30)))
            error = (p - labels[some]) / len(some)
            slope = error @ values
            pairs = values.T @ (error[:, None] * (values @ factors)) - (error @ values ** 2)[:, None] * factors
            steps = [np.array([error.sum()]), slope + 1e-5 * weight, pairs + 1e-5 * factors]
            for x, g, total in zip(model, steps, past):
                total += g * g
                x -= 0.1 * g / np.sqrt(total)
    return float(model[0][0]), model[1], model[2]


def train(texts: DataFrame, seed: int = 0) -> tuple[np.ndarray, bytes]:
    """The model behind ``texts`` (``text``, ``label`` 0 or 1, ``order``): its terms, and its numbers as 64-bit floats."""
    known = telling_terms(texts)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(known)
        for batch in slices(batches, "text"):
            doc, at, dense = finder.find(batch.column("text"))
            ends = pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, kind)) for x, kind in ((at, pa.int32()), (dense, pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("label"), *lists], names=["order", "label", "terms", "densities"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, densities, labels = [], [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            rows += [np.array(x, dtype=np.int64) for x in batch.column("terms").to_pylist()]
            densities += [np.array(x) for x in batch.column("densities").to_pylist()]
        intercept, weight, factors = fit(rows, densities, np.array(labels), len(known), seed)
        yield pa.RecordBatch.from_pydict({"model": pa.array([np.concatenate([[intercept], weight, factors.ravel()]).astype("<f8").tobytes()], pa.binary())})

    marked = texts.select("order", "label", "text").mapInArrow(mark, "order long, label int, terms array<int>, densities array<double>")
    found = marked.orderBy("order", "label", "terms", "densities").coalesce(1).mapInArrow(learn, "model binary").collect()
    return known, bytes(found[0]["model"]) if found else np.zeros(1, "<f8").tobytes()


def score(documents: DataFrame, model: tuple[np.ndarray, bytes]) -> DataFrame:
    """``documents`` with a ``toxicity`` from 0 to 1, higher for toxic texts; ``text`` and all other columns stay."""
    documents = documents.select(*(c for c in documents.columns if c.lower() != "toxicity"))
    schema = T.StructType(list(documents.schema.fields)).add("toxicity", T.DoubleType())
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = shared.value
        finder, values = TermFinder(known), np.frombuffer(values, dtype="<f8")
        intercept, weight, factors = values[0], values[1:len(known) + 1], values[len(known) + 1:].reshape(len(known), FACTORS)
        for batch in slices(batches, "text"):
            n = batch.num_rows
            doc, at, dense = finder.find(batch.column("text"))
            value = intercept + np.bincount(doc, dense * weight[at], n)
            for f in range(FACTORS):
                v = dense * factors[at, f]
                value += (np.bincount(doc, v, n) ** 2 - np.bincount(doc, v * v, n)) / 2
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30))))], names=schema.names)

    return documents.mapInArrow(scan, schema)


def toxicity_scores(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) with a ``toxicity`` learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Learns from at most ``sample`` labelled texts, one for each id; labels that are null, have no id or no document are
    ignored, and an id that is labelled both ways counts as toxic.  Only the text enters a score.  Null and empty texts get
    the score of a text without telling terms.  Repeated rows are each scored.  Without labels of both classes every text
    gets the same score.  A column named ``toxicity`` is replaced; all others stay.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")) \
        .withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(sample)
    # ``chosen`` has at most ``sample`` short rows, so the texts need not be shuffled to meet it.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label", "order").agg(F.max("text").alias("text"))
    return score(documents, train(checkpointed(texts.select("text", "label", "order"))))
