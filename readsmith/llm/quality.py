"""Judge text quality with a naive Bayes support vector machine.

A text is the set of its n-grams: runs of three bytes, single words, and pairs of
neighbouring words.  Pairs of one word twice are marked by how large a share of the
text they are, whatever the word.  Each n-gram is weighted by the log-count ratio of the two
classes, as naive Bayes would, and a linear model with hinge loss is fitted to the
weighted indicators by dual coordinate descent.  A logistic curve, fitted to labelled texts that
the model has not seen, turns its margins into scores between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readsmith.llm.words import WordReader, mix, slices, utf8

#: N-grams are hashed into so many features.
FEATURES = 1 << 17
#: Labelled texts that the model learns from at most, chosen by a hash of their id.
SAMPLE = 8_000
EPOCHS = 8
COST = 1.0
#: Added to a text's squared length, so that a few n-grams alone don't decide.
DAMPING = 60.0

_NOT_BLANK = np.ones(256, dtype=bool)
_NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
_DOCS = 128  # texts whose features are marked in one table


def ngram_features(batch: pa.RecordBatch, reader: WordReader) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts at a time: their number, and the document and feature of each distinct n-gram."""
    for at in range(0, batch.num_rows, _DOCS):
        column = batch.column("text").slice(at, _DOCS)
        data, offsets = utf8(column)
        data, offsets = data[offsets[0]:offsets[-1]].astype(np.uint32), offsets - offsets[0]
        seen = np.zeros(len(column) * FEATURES, dtype=bool)

        def mark(doc: np.ndarray, value: np.ndarray) -> None:
            seen[doc * FEATURES + (value & np.uint64(FEATURES - 1)).astype(np.int64)] = True

        if len(data) > 2:
            doc = np.repeat(np.arange(len(column)), np.diff(offsets))
            three = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]).astype(np.uint64)
            same = doc[:-2] == doc[2:]
            mark(doc[:-2][same], mix(three[same]))
        words = reader.read(column)
        mark(words.doc, words.hash)
        same = words.doc[:-1] == words.doc[1:]
        first, second = words.hash[:-1][same], words.hash[1:][same]
        again = first == second
        mark(words.doc[:-1][same][~again], mix(first * np.uint64(3) + second)[~again])
        repeats = np.bincount(words.doc[:-1][same][again], minlength=len(column))
        for level in range(1, 7):  # more than a half, a quarter and so on of the words repeat their neighbour
            often = np.flatnonzero(repeats << level > words.count)
            mark(often, np.full(len(often), level, dtype=np.uint64))
        found = np.flatnonzero(seen)
        yield len(column), found // FEATURES, found % FEATURES


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, float, float, float]:
    """Fit the model to each text's features and 0/1 label.

    Returns the n-grams' weights and squared ratios, the intercept, and slope and offset of the logistic curve.
    """
    rng = np.random.default_rng(seed)
    held = rng.random(len(rows)) < 0.2 if len(rows) >= 50 else np.zeros(len(rows), bool)
    learn = np.flatnonzero(~held)
    counts = np.ones((2, FEATURES))
    for i in learn:
        counts[labels[i], rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[x] / np.sqrt(DAMPING + np.sum(ratio[x] ** 2)) for x in rows]  # long texts weigh the same
    weight, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    active = learn
    for _ in range(EPOCHS):
        settled = []
        for i in rng.permutation(active).tolist():
            x, v, y = rows[i], values[i], 2 * int(labels[i]) - 1
            gradient = y * (weight[x] @ v + bias) - 1
            new = min(COST, max(0.0, alpha[i] - gradient / 2))  # 2: a vector of length 1 and the intercept's 1
            if new == alpha[i] and abs(gradient) > 0.5:
                settled.append(i)  # far on its side of the margin
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weight[x] += step * v
                bias += step
                alpha[i] = new
        active = np.setdiff1d(active, settled)
    judged = np.flatnonzero(held) if held.any() and len(set(labels[held].tolist())) == 2 else np.arange(len(rows))
    margin = np.array([weight[rows[i]] @ values[i] + bias for i in judged])
    slope, offset = _logistic(margin, labels[judged])
    return weight * ratio, ratio ** 2, bias, slope, offset


def _logistic(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt's curve by Newton steps, with targets drawn off 0 and 1 as he advises."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    theta, x = np.array([1.0, 0.0]), np.stack([margin, np.ones(len(margin))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (target - p) - 1e-4 * theta)
        theta = theta + np.clip(step, -5, 5)
    return float(max(theta[0], 1e-3)), float(theta[1])


def _constant(labels: list[int]) -> tuple:
    """The model when there is nothing to tell apart: every text gets the share of ones."""
    share = (sum(labels) + 1) / (len(labels) + 2)
    return np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share)))


def _packed(model: tuple) -> bytes:
    return b"".join(np.asarray(x, dtype="<f4").tobytes() for x in model)


def train(texts: DataFrame, seed: int = 0) -> bytes:
    """The model behind ``texts`` (``text``, ``label`` 0 or 1), a bounded sample that one task learns from."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, labels = WordReader(_NOT_BLANK), [], []
        for batch in slices(batches, "text"):
            labels += batch.column("label").to_pylist()
            for n, doc, feature in ngram_features(batch, reader):
                rows += np.split(feature, np.searchsorted(doc, np.arange(1, n)))
        model = fit(rows, np.array(labels), seed) if len(set(labels)) > 1 else _constant(labels)
        yield pa.RecordBatch.from_pydict({"model": pa.array([_packed(model)], pa.binary())})

    found = texts.orderBy("order").coalesce(1).select("text", "label").mapInArrow(learn, "model binary").collect()
    return bytes(found[0]["model"]) if found else _packed(_constant([]))


def score(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` with a ``score`` (0 to 1, higher for better texts); ``text`` and all other columns stay."""
    documents = documents.select(*(c for c in documents.columns if c.lower() != "score"))
    schema = T.StructType(list(documents.schema.fields)).add("score", T.DoubleType())
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, values = WordReader(_NOT_BLANK), np.frombuffer(shared.value, dtype="<f4").astype(np.float64)
        weight, square, (bias, slope, offset) = values[:FEATURES], values[FEATURES:2 * FEATURES], values[2 * FEATURES:]
        for batch in slices(batches, "text"):
            margins = []
            for n, doc, feature in ngram_features(batch, reader):
                norm = np.sqrt(DAMPING + np.bincount(doc, square[feature], n))
                margins.append(np.bincount(doc, weight[feature], n) / norm + bias)
            scores = 1 / (1 + np.exp(-np.clip(slope * np.concatenate(margins) + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return documents.mapInArrow(scan, schema)


def quality_scores(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) with a ``score`` learned from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Learns from at most ``sample`` labelled texts, one for each id; labels that are null or without a document are ignored.
    Only the text enters a score.  Null and empty texts get the score of a text without n-grams.
    Without labels of both classes every text gets the same score.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label")) \
        .withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(sample)
    # One text for each id, so that the sample stays bounded when an id is repeated.
    texts = documents.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "label", "order").agg(F.max("text").alias("text")) \
        .select("text", F.col("label").cast("int").alias("label"), F.xxhash64("order", "text").alias("order"))
    return score(documents, train(texts))
