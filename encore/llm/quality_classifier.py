"""Tell acceptable documents from junk and abuse by co-training.

Two classifiers see different sides of a document: one its text (words and shape), the other
its metadata (source, language, size).  Over several rounds each judges all unlabelled
documents, and the other learns from the clear cases.  Both are then calibrated on
labelled documents that neither has seen, combined, and score every document.

What is learned from at once is bounded (``Settings``): a random sample of the labelled documents,
and in each round one of the clear cases, in which copies of a text count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.quality_rules import SYMBOLS, per_text
from encore.llm.textblocks import LOWER, PUNCTUATION, HashSet, RangeHash, hash_words, text_blocks, word_bounds

METADATA = ("source", "lang")


@dataclass(frozen=True)
class Settings:
    """Bounds of the learning samples, in documents, and how training runs."""

    labelled: int = 8_000
    exchanged: int = 200  # clear cases that a view hands to the other in a round
    clear: float = 2.0  # log odds from which a case is clear
    features: int = 300  # words that the text view may use
    rounds: int = 3
    accept: float = 0.5


def _features(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and document of the words, shape of the text, and hashes of the metadata (columns)."""
    low = LOWER[data]
    starts, ends = word_bounds(low, offsets, PUNCTUATION)
    bounds = np.searchsorted(starts, offsets)
    words = np.maximum(np.diff(bounds), 1)
    size = np.maximum(np.diff(offsets), 1)
    upper = low != data
    marks = PUNCTUATION[low] & (data > 32) & ~np.isin(data, np.frombuffer(b".,;:'\"-()?\n", np.uint8))
    hashes = RangeHash(low)(starts, ends)
    again = np.append(False, hashes[1:] == hashes[:-1]) if len(hashes) else np.zeros(0, bool)
    shape = np.stack([
        per_text(again, bounds) / words,
        per_text(upper, offsets) / size, per_text(SYMBOLS[data], offsets) / size, per_text(marks, offsets) / size,
        per_text(ends - starts, bounds) / words, per_text(data == 10, offsets) / words,
    ], 1)
    numbers = np.diff(offsets).astype(float)
    meta = [[f"{c}={v}" for v in rows.column(c).to_pylist()] for c in METADATA]
    meta.append([f"size={int(np.log2(n + 1) * 2)}" for n in numbers])
    hashed = np.stack([hash_words(column) for column in meta], 1) if len(rows) else np.zeros((0, len(meta)), np.uint64)
    return hashes, np.repeat(np.arange(len(rows)), np.diff(bounds)), shape, hashed


FEATURES = "words binary, shape array<double>, meta array<long>"


def _packed(words: np.ndarray, doc: np.ndarray, shape: np.ndarray, meta: np.ndarray, which: np.ndarray) -> list[tuple[bytes, list, list]]:
    """Features of the chosen documents of a block; each word's hash once."""
    edges = np.searchsorted(doc, np.stack([which, which + 1]))
    return [(np.unique(words[a:b]).tobytes(), shape[i].tolist(), meta[i].view(np.int64).tolist()) for i, a, b in zip(which, *edges)]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        packed = _packed(*_features(rows, data, offsets), np.arange(len(rows)))
        yield pa.RecordBatch.from_arrays([rows.column("bad"), *map(pa.array, zip(*packed))], ["bad", "words", "shape", "meta"])


class View:
    """Logistic regression on the presence of hashed features and on numbers."""

    def __init__(self, limit: int, numbers: bool):
        self.limit, self.numbers = limit, numbers

    def _rows(self, flat: np.ndarray, doc: np.ndarray, shape: np.ndarray) -> np.ndarray:
        at, number = self.known.find(flat)
        x = np.zeros((len(shape), len(self.known.values) + self.middle.size + 1))
        x[doc[at], number] = 1
        if self.numbers:
            x[:, len(self.known.values) : -1] = np.clip((shape - self.middle) / self.scale, -8, 8)
        x[:, -1] = 1
        return x

    def fit(self, flat: np.ndarray, doc: np.ndarray, shape: np.ndarray, bad: np.ndarray, penalty: float = 1.0) -> None:
        """Keep the features that tell the classes apart best, then fit their weights by Newton's method."""
        pair = np.unique(np.stack([flat, doc.astype(np.uint64)]), axis=1)
        value, which = np.unique(pair[0], return_inverse=True)
        of_bad = bad[pair[1].astype(np.int64)]
        total, inside = np.bincount(which), np.bincount(which, of_bad)
        share = bad.mean()
        score = np.abs(inside - total * share) / np.sqrt(total * share * (1 - share) + 1)
        pick = np.argsort(-score, kind="stable")[: self.limit]
        self.known = HashSet(value[pick[score[pick] > 3]] if self.numbers else value[pick])
        self.middle = shape.mean(0) if self.numbers else np.zeros(0)
        self.scale = shape.std(0) + 1e-6 if self.numbers else np.ones(0)
        x = self._rows(flat, doc, shape)
        self.weights = newton(x, bad, penalty)

    def score(self, flat: np.ndarray, doc: np.ndarray, shape: np.ndarray) -> np.ndarray:
        """Log odds that each document is bad."""
        at, number = self.known.find(flat)
        pair = np.unique(doc[at] * (len(self.known.values) + 1) + number)
        out = np.full(len(shape), self.weights[-1])
        out += np.bincount(pair // (len(self.known.values) + 1), self.weights[pair % (len(self.known.values) + 1)], len(shape))
        if self.numbers:
            out += np.clip((shape - self.middle) / self.scale, -8, 8) @ self.weights[len(self.known.values) : -1]
        return out


def newton(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 12) -> np.ndarray:
    """Weights of an L2-penalised logistic regression; the last column is the constant."""
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w


@dataclass
class CoTrained:
    """Both views with the weights that combine them, or none if there was nothing to learn."""

    text: View | None = None
    meta: View | None = None
    weights: np.ndarray | None = None  # of the text view, the metadata view and the constant

    def probability(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.clip(text, -20, 20) * self.weights[0] + np.clip(meta, -20, 20) * self.weights[1] + self.weights[2], -30, 30)))


def odds_of(views: dict[str, View], features: tuple[np.ndarray, ...]) -> dict[str, np.ndarray]:
    """Log odds of each document in both views."""
    words, doc, shape, meta = features
    return {
        "text": views["text"].score(words, doc, shape),
        "meta": views["meta"].score(meta.ravel(), np.repeat(np.arange(len(meta)), meta.shape[1]), shape),
    }


def _clear_cases(views: dict[str, View], limits: dict[float, int], clear: float):
    """A random sample of a partition's clear cases of each view and class: those with the smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[str, float], dict[int, tuple]] = {(name, bad): {} for name in views for bad in limits}
        for rows, data, offsets in text_blocks(batches):
            features = _features(rows, data, offsets)
            place = RangeHash(data)(offsets[:-1], offsets[1:]).view(np.int64)
            for name, odds in odds_of(views, features).items():
                for bad, limit in limits.items():
                    held = best[name, bad]
                    sure = np.flatnonzero((odds > clear) if bad else (odds < -clear))
                    sure = sure[np.unique(place[sure], return_index=True)[1]][:limit]
                    if len(held) == limit:
                        sure = sure[place[sure] < max(held, default=0)]
                    held.update(zip(place[sure].tolist(), _packed(*features, sure)))
                    best[name, bad] = dict(sorted(held.items(), key=lambda kept: kept[0])[:limit])
        found = [(name, bad, at, *packed) for (name, bad), held in best.items() for at, packed in held.items()]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["view", "bad", "place", "words", "shape", "meta"])

    return run


class Examples:
    """Features of documents to learn from."""

    def __init__(self, rows: list):
        self.words = [np.frombuffer(r.words, np.uint64) for r in rows]
        self.meta = [np.array(r.meta, np.int64).view(np.uint64) for r in rows]
        self.shape = np.array([r["shape"] for r in rows])
        self.bad = np.array([r.bad for r in rows])

    def seen_as(self, view: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = self.words if view == "text" else self.meta
        return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts]), self.shape


def co_train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(), doc_id: str = "doc_id", text: str = "text") -> CoTrained:
    """Learn from ``labels`` (doc_id, quality, toxic): bad is toxic or without quality.

    If the labelled documents aren't of both classes, or there are fewer than eight, nothing can be told
    apart: the result then accepts every document.
    """
    labels = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("t"), F.min("quality").alias("q"))
    labels = labels.select("id", F.when((F.col("t") > 0) | (F.col("q") < 1), 1.0).when(F.col("q").isNotNull(), 0.0).alias("bad")).where("bad is not null")
    share = min(1.0, settings.labelled / max(1, labels.count()))
    known = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    docs = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"), *(F.col(c).cast("string").alias(c) for c in METADATA))
    # The sample's ids are bounded by the settings, so every task can have them.
    described = docs.join(F.broadcast(known), "id").drop("id").mapInArrow(_describe, f"bad double, {FEATURES}").collect()
    rows = sorted(described, key=lambda r: (bytes(r.words), r.meta, r["shape"]))
    held, learn = rows[::4], [r for i, r in enumerate(rows) if i % 4]
    if min(len({r.bad for r in part}) for part in (held, learn)) < 2:
        return CoTrained()
    free = docs.join(F.broadcast(known), "id", "left_anti").drop("id")
    many = max(1, round(settings.exchanged * float(np.mean([r.bad for r in learn]))))
    limits = {1.0: many, 0.0: max(1, settings.exchanged - many)}  # as many of each class as the labels have
    views = {"text": View(settings.features, True), "meta": View(settings.features, False)}
    given: dict[str, list] = {name: [] for name in views}  # what each view has got from the other one
    for turn in range(settings.rounds + 1):
        for name, view in views.items():
            examples = Examples(learn + given[name])
            view.fit(*examples.seen_as(name), examples.bad)
        if turn < settings.rounds:
            found = free.mapInArrow(_clear_cases(views, limits, settings.clear), f"view string, bad double, place long, {FEATURES}")
            order = Window.partitionBy("view", "bad").orderBy("place")
            limit = F.when(F.col("bad") > 0, limits[1.0]).otherwise(limits[0.0])
            cases = found.dropDuplicates(["view", "bad", "place"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            cases = sorted(cases.collect(), key=lambda r: (r.bad, r.place))
            given = {"text": [r for r in cases if r["view"] == "meta"], "meta": [r for r in cases if r["view"] == "text"]}
    examples = Examples(held)
    scores = [np.clip(view.score(*examples.seen_as(name)), -20, 20) for name, view in views.items()]
    return CoTrained(views["text"], views["meta"], newton(np.stack([*scores, np.ones(len(held))], 1), examples.bad, 1e-2))


def _score(model: CoTrained):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            score = np.ones(len(rows))
            if model.text is not None:
                odds = odds_of({"text": model.text, "meta": model.meta}, _features(rows, data, offsets))
                score -= model.probability(odds["text"], odds["meta"])
            yield pa.RecordBatch.from_arrays([rows.column("row"), score], ["row", "quality_score"])

    return run


def score_quality(docs: DataFrame, model: CoTrained, text: str = "text") -> DataFrame:
    """Every input row as ``row`` with ``quality_score``, the probability that it is acceptable.

    Needs columns named in ``METADATA``; nulls there are a value of their own, and a null text
    reads as empty.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"),
        *(F.col(c).cast("string").alias(c) for c in METADATA),
    )
    return rows.mapInArrow(_score(model), f"row {rows.schema['row'].dataType.simpleString()}, quality_score double")


def run_quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = co_train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "row.doc_id", "quality_score", (F.col("quality_score") >= Settings.accept).alias("kept")
    )
