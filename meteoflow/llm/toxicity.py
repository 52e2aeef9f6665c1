"""A convolutional text classifier for toxicity, with a threshold for each language.

Words are hashed to embeddings, filters of several widths slide over them and only each filter's highest
value in a text counts. All labelled texts are learned from: each task trains a model on its share of them, the
models' average scores the texts kept aside for the thresholds, and then all texts in batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.language_model import average
from meteoflow.llm.words import SPACE, mix, pieces, text_slices, words

BETWEEN = SPACE.copy()
BETWEEN[[ord(c) for c in ".,;:!?\"'()[]{}*#$%&|<>_-"]] = True
WIDTHS = (1, 2, 3)
THRESHOLD = 0.7
# Labelled texts for each training task, and the most words that one task trains on at a time.
TASK_TEXTS, BLOCK_WORDS = 6000, 1 << 23
# Scores are counted in steps of 1 / STEPS to find the thresholds.
STEPS = 1000
# Frequent words that tell a text's language.
LANGUAGES = {
    "en": "the of and to is that it for was with as by this are from",
    "fr": "le les et des une un du est dans pour pas qui sur avec au",
    "de": "der die und das von zu den ist mit sich auf für im dem nicht",
    "es": "el los y en las del por con una su para como se lo al",
}


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding rows for every word, its own and that of its first five bytes, and each text's bounds in them."""
    found = words(texts, between=BETWEEN)
    start = np.zeros(len(found.hashes), np.uint64)
    data = np.append(found.data, np.zeros(5, np.uint8))
    for k in range(5):
        start = start << np.uint64(8) | np.where(found.starts + k < found.ends, data[found.starts + k], 0).astype(np.uint64)
    rows = np.stack((found.hashes, mix(start)), axis=1) % np.uint64(buckets)
    return rows.astype(np.int32), found.bounds


class ToxicityModel:
    """Embeddings, filters and an output weight for each filter."""

    def __init__(self, buckets: int = 1 << 16, size: int = 8, filters: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.1, (buckets + 1, size)).astype(np.float32)
        self.words[-1] = 0  # what follows a text's last word
        self.filters = [rng.normal(0, 0.3, (width, size, filters)).astype(np.float32) for width in WIDTHS]
        self.weights = np.full(len(WIDTHS) * filters, 0.3, np.float32)
        self.bias = np.float32(-1.0)
        self.shifts = np.zeros(len(LANGUAGES) + 1, np.float32)
        names = [word_buckets(pa.array([x]), buckets)[0] for x in LANGUAGES.values()]
        self.language = np.zeros((buckets + 1, len(LANGUAGES)), np.int32)
        for k, rows in enumerate(names):
            self.language[rows[:, 0], k] = 1

    @property
    def buckets(self) -> int:
        return len(self.words) - 1

    def fit(self, ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, rounds: int = 4, rate: float = 0.1, seed: int = 7) -> None:
        """Train on texts given as embedding rows.

        The first number of a word's embedding begins as the part of its log-odds between the two labels that is
        beyond two and a half standard errors, so that the filters have something to find; words of fewer than three texts
        begin as unknown and stay so.
        """
        after = np.full((max(WIDTHS) - 1, 2), self.buckets, np.int32)
        rows = [np.concatenate((ids[a:b], after)) for a, b in zip(bounds[:-1], bounds[1:])]
        train = np.arange(len(rows))
        seen = [np.zeros(self.buckets + 1) for _ in range(2)]
        for k in train:
            seen[int(toxic[k])][np.unique(rows[k])] += 1
        logs = [np.log((x + 0.5) / (max(1, (toxic == y).sum()) + 1)) for y, x in enumerate(seen)]
        sure = (logs[1] - logs[0]) / np.sqrt(1 / (seen[0] + 0.5) + 1 / (seen[1] + 0.5))
        rare = seen[0] + seen[1] < 3
        rare[-1] = True
        self.words[:, 0] = np.where(rare, 0, np.clip(sure - 2.5, 0, 2))
        self.words[rare, 1:] = 0
        for filters in self.filters:
            filters[:, 0] = np.abs(filters[:, 0]) + 0.2
        rng, balance = np.random.default_rng(seed), np.sqrt(max(1, (toxic == 0).sum()) / max(1, (toxic == 1).sum()))
        size = len(self.weights) // len(WIDTHS)
        for turn in range(rounds):
            step = rate / (1 + turn)
            for k in rng.permutation(train):
                peaks, places = [], []
                vectors = self.words[rows[k]].sum(1)
                count = max(1, len(rows[k]) - max(WIDTHS) + 1)
                for width, filters in zip(WIDTHS, self.filters):
                    found = sum(vectors[i : i + count] @ filters[i] for i in range(width) if len(vectors) >= i + count)
                    places.append(found.argmax(0))
                    peaks.append(found[places[-1], np.arange(size)])
                pooled = np.maximum(np.concatenate(peaks), 0)
                error = self._sigmoid(pooled @ self.weights + self.bias) - toxic[k]
                error *= balance if toxic[k] else 1
                slope = error * self.weights * (pooled > 0)
                self.weights -= step * error * pooled / 10
                self.bias -= step * error
                for w, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
                    part = slope[w * size : (w + 1) * size]
                    for i in range(width):
                        at = rows[k][np.minimum(places[w] + i, len(rows[k]) - 1)]
                        change = part[:, None] * filters[i].T
                        filters[i] -= step / 10 * self.words[at].sum(1).T * part
                        for one in at.T:
                            np.add.at(self.words, one, -step / 10 * change * ~rare[one, None])

    def pack(self) -> np.ndarray:
        """All that `fit` trains, as one row of numbers."""
        return np.concatenate([x.ravel() for x in (self.words, *self.filters, self.weights, self.bias)]).astype(np.float32)

    def unpack(self, values: np.ndarray) -> None:
        parts = np.split(values, np.cumsum([x.size for x in (self.words, *self.filters, self.weights)]))
        self.words = parts[0].reshape(self.words.shape)
        self.filters = [part.reshape(x.shape) for part, x in zip(parts[1:], self.filters)]
        self.weights, self.bias = parts[-2], parts[-1][0]

    def set_thresholds(self, language: np.ndarray, value: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> None:
        """Move each language's scores so that its best threshold on the texts kept aside lies at THRESHOLD.

        Given is how many clean and toxic texts of a language have a score. A share of clean texts that are rejected
        counts five times as much as a share of toxic ones that are missed.
        """

        def best(rows: np.ndarray) -> float:
            values, place = np.unique(value[rows], return_inverse=True)
            cuts = np.concatenate((values[:1] - 1, (values[1:] + values[:-1]) / 2, values[-1:] + 1))
            above = [np.append(np.cumsum(np.bincount(place, x[rows])[::-1])[::-1], 0) for x in (toxic, clean)]
            quality = above[0] / above[0][0] - 5 * above[1] / above[1][0]
            top = np.flatnonzero(quality == quality.max())
            return float(cuts[[top[0], top[-1]]].mean())

        known = lambda rows: toxic[rows].sum() >= 10 and clean[rows].sum() >= 10
        every = np.ones(len(value), bool)
        shared = best(every) if known(every) else 0.0
        for k in range(len(self.shifts)):
            rows = language == k
            self.shifts[k] = best(rows) if known(rows) else shared

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def raw(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        full = np.flatnonzero(np.diff(bounds))
        pooled = np.zeros((len(bounds) - 1, len(self.weights)), np.float32)
        language = np.full(len(bounds) - 1, len(LANGUAGES))
        if len(full):
            starts, size = bounds[:-1][full], len(self.weights) // len(WIDTHS)
            padded = np.concatenate((ids, np.full((max(WIDTHS), 2), self.buckets, np.int32)))
            stop = np.repeat(bounds[1:], np.diff(bounds))
            for w, filters in enumerate(self.filters):
                found = np.zeros((len(ids), size), np.float32)
                for i, one in enumerate(filters):
                    after = padded[i : i + len(ids)]
                    after = np.where((np.arange(i, len(ids) + i) < stop)[:, None], after, self.buckets) if i else after
                    table = self.words @ one
                    found += table[after[:, 0]] + table[after[:, 1]]
                pooled[full, w * size : (w + 1) * size] = np.maximum(np.maximum.reduceat(found, starts), 0)
            votes = np.add.reduceat(self.language[ids[:, 0]], starts)
            language[full] = np.where(votes.max(1) > 0, votes.argmax(1), len(LANGUAGES))
        return pooled @ self.weights + self.bias, language

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts; THRESHOLD or more means toxic."""
        raw, language = self.raw(*word_buckets(texts, self.buckets))
        return self._sigmoid(raw - self.shifts[language] + np.log(THRESHOLD / (1 - THRESHOLD)))


def train_toxicity(documents: DataFrame, labels: DataFrame, buckets: int = 1 << 16) -> ToxicityModel:
    """Train on all labelled documents; every fourth, by hash of the doc_id, is kept for the thresholds only.

    Rows without a doc_id or a label of 0 or 1 are not used. Without any usable row the model finds nothing toxic.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    tasks = math.ceil(known.count() / TASK_TEXTS)
    model = ToxicityModel(buckets)
    if not tasks:
        return model
    aside = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(4)) == 3

    def labelled(chosen: Column) -> DataFrame:
        """Texts and labels, dealt by doc_id."""
        sides = [x.where(chosen).repartition(tasks, "doc_id") for x in (documents.select("doc_id", "text"), known)]
        return sides[0].join(sides[1], "doc_id").select(F.col("doc_id").cast("long"), "toxic", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Embedding rows, bounds and labels of as many texts as have about BLOCK_WORDS words."""
        held, size = [], 0
        for part in pieces(batches):
            held.append((*word_buckets(part.column("text"), buckets), part.column("toxic").to_numpy()))
            size += len(held[-1][0])
            if size >= BLOCK_WORDS:
                yield _joined(held)
                held, size = [], 0
        if held:
            yield _joined(held)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total, seen = 0, 0
        for ids, bounds, toxic in blocks(batches):
            own = ToxicityModel(buckets)
            own.fit(ids, bounds, toxic)
            total, seen = total + own.pack() * len(toxic), seen + len(toxic)
        if seen:
            part = pa.array([TaskContext.get().partitionId() % tasks], pa.int64())
            packed = pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([part, pa.array([seen]), packed], ["part", "tokens", "weights"])

    _, raw = average(labelled(~aside).mapInArrow(fit, "part long, tokens long, weights binary"), max(2, tasks))
    if raw:
        model.unpack(np.frombuffer(raw, np.float32))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            value, language = shared.value.raw(*word_buckets(part.column("text"), buckets))
            step = np.round(np.clip(value, -30, 30) * STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(language.astype(np.int32)), pa.array(step), part.column("toxic")], ["language", "step", "toxic"])

    scores = labelled(aside).mapInArrow(score, "language int, step int, toxic int").groupBy("language", "step")
    found = scores.agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    shared.unpersist()
    language, step, clean, toxic = (found[c].to_numpy() for c in ("language", "step", "clean", "toxic"))
    model.set_thresholds(language, step / STEPS, clean, toxic)
    return model


def _joined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, bounds, toxic = zip(*parts)
    sizes = np.concatenate([np.diff(x) for x in bounds])
    return np.concatenate(ids), np.concatenate(([0], np.cumsum(sizes))), np.concatenate(toxic)


def toxicity_of(text: Column, model: Broadcast) -> Column:
    """The shared model's score of each whole text. Null and empty texts get one, too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.value.score(part) for part in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the model's score of each whole text, to all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.withColumn("toxicity", toxicity_of(F.col("text"), shared))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't toxic, with all their columns.

    Every row is judged by its own text, so repeated rows go or stay together; an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train_toxicity(documents, labels))
    return documents.where(toxicity_of(F.col("text"), shared) < THRESHOLD)
