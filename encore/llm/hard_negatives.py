"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact inner products of whole-number vectors, found without multiplying.  For
every eight dimensions a table holds the sum of each subset of an anchor's components.  A
candidate's components are cut into bit planes, of which eight dimensions make one byte: the
byte picks the right sum from the table, and the planes are shifted and added up (the "Four
Russians" way of multiplying by table).

Anchors are taken in blocks of bounded size.  Each block is sent to all tasks twice: first to
find its positives among the rows of its labels, then its negatives among all others.  A task
keeps only the best rows it has seen for each search, and Spark merges those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score in per cent of the positive's.
BAND = (30, 90)

ANCHOR_TILE = 256
CANDIDATE_TILE = 512
LOWEST = np.iinfo(np.int64).min

FOUND = "search long, score long, id long"


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row per vector of floor(scale * component); shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For each group of eight dimensions, the sums of all 256 subsets: (group, subset, anchor)."""
    groups = anchors.shape[1] // 8
    parts = anchors.T.reshape(groups, 8, len(anchors)).astype(kind)
    sums = np.zeros((groups, 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Two's complement planes, lowest first: one byte per eight dimensions, (plane, group, row)."""
    count = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    grouped = rows.reshape(len(rows), -1, 8)
    planes = [np.packbits((grouped >> bit & 1).astype(np.uint8), axis=2, bitorder="little")[:, :, 0].T for bit in range(count)]
    return np.array(planes)


def scored_tiles(rows: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All inner products of rows with anchors, as (row numbers, anchor numbers, scores)."""
    width = -(-max(rows.shape[1], anchors.shape[1], 1) // 8) * 8
    rows, anchors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, anchors))
    planes = bit_planes(rows)
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) << len(planes)
    kind = np.int32 if largest < 2**31 else np.int64
    for first in range(0, len(anchors), ANCHOR_TILE):
        columns = np.arange(first, min(first + ANCHOR_TILE, len(anchors)))
        sums = subset_sums(anchors[columns], kind)
        for start in range(0, len(rows), CANDIDATE_TILE):
            tile = np.arange(start, min(start + CANDIDATE_TILE, len(rows)))
            total = np.zeros((len(tile), len(columns)), kind)
            picked = np.empty_like(total)
            for number in reversed(range(len(planes))):
                total <<= 1
                for group, bytes_ in enumerate(planes[number][:, tile]):
                    np.take(sums[group], bytes_, axis=0, out=picked, mode="clip")
                    total += picked
                if number == len(planes) - 1:  # the sign's plane counts below zero
                    np.negative(total, out=total)
            yield tile, columns, total


class Best:
    """The ``count`` best rows of each search: highest score first, then smallest id."""

    def __init__(self, searches: int, count: int):
        self.count = count
        self.least = np.full(searches, LOWEST)  # below this, a row can't be among the best
        self.rows = np.zeros((3, 0), np.int64)
        self.new: list[np.ndarray] = []

    def add(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.new.append(np.stack([search, score, ids]).astype(np.int64))
        if sum(x.shape[1] for x in self.new) > max(1 << 14, self.rows.shape[1]):
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows, self.new = rows[:, place < self.count], []
        last = rows[:, place == self.count - 1]
        self.least[last[0]] = last[1]
        return self.rows


def _search(anchors: pa.Table, scale: int, look: Callable, searches: int, count: int) -> Callable:
    """Find the best rows of a partition for each search; ``look`` says which scores count."""
    sent = anchors.combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = whole_numbers(sent["vector"].combine_chunks(), scale)
        names, labels = sent["id"].to_numpy(), sent["label"].to_numpy()
        best = Best(searches, count)
        for batch in batches:
            if batch.num_rows:
                look(best, whole_numbers(batch["vector"], scale), batch["id"].to_numpy(), batch["label"].to_numpy(), vectors, names, labels)
        yield pa.RecordBatch.from_arrays(list(best.settle()), ["search", "score", "id"])

    return run


def _positives(best: Best, rows, ids, kinds, vectors, names, labels) -> None:
    """One search per anchor, among the other rows of its label."""
    for label in np.intersect1d(kinds, labels):
        mine, theirs = np.flatnonzero(labels == label), np.flatnonzero(kinds == label)
        for tile, columns, scores in scored_tiles(rows[theirs], vectors[mine]):
            at, of = np.nonzero(scores >= best.least[mine[columns]])
            row, anchor = theirs[tile[at]], mine[columns[of]]
            other = ids[row] != names[anchor]
            best.add(anchor[other], scores[at, of][other], ids[row[other]])


def _negatives(low: np.ndarray, high: np.ndarray) -> Callable:
    """One search per anchor and positive: ``low`` and ``high`` bound its scores, (positive, anchor)."""

    def look(best: Best, rows, ids, kinds, vectors, names, labels) -> None:
        least = best.least.reshape(low.shape)
        for tile, columns, scores in scored_tiles(rows, vectors):
            other = kinds[tile][:, None] != labels[columns]
            for number in range(len(low)):
                floor = np.maximum(least[number], low[number])[columns]
                at, of = np.nonzero(other & (scores >= floor) & (scores <= high[number, columns]))
                best.add(number * low.shape[1] + columns[of], scores[at, of], ids[tile[at]])

    return look


def _first(found: DataFrame, count: int) -> DataFrame:
    """The best rows of each search over all partitions, numbered from 1."""
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str, label: str) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(embedding).alias("vector"))
    return rows.where("id is not null and label is not null and vector is not null").where(~F.exists("vector", odd))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
    scale: int = SCALE,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    block: int = 16_384,
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels.

    An anchor is a row for which ``is_anchor``, a condition on the column ``id``, holds.  Its
    positives are the ``positives`` best other rows of its label.  Negatives score between
    ``band`` per cent of the positive.  Scores are exact inner products of the vectors after
    floor(``scale`` * component); equal scores are ordered by id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    Rows without id, label or vector, or with a component that is null or not finite, take
    no part.  Missing components count as zero.  Rows that share an anchor's id are never its
    positives, and anchor rows that are equal throughout are searched once.

    The anchors are read ``block`` at a time, and each block reads all vectors twice; the table should
    therefore be a stored one.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, vec_id, embedding, label)
    anchors = rows.where(is_anchor).distinct()
    blocks = max(1, -(-anchors.count() // block))
    results = []
    for number in range(blocks):
        mine = anchors.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == number).toArrow()
        names = mine["id"].to_numpy()
        look = _search(mine, scale, _positives, len(names), positives)
        found = _first(rows.mapInArrow(look, FOUND), positives).toArrow().sort_by([("search", "ascending"), ("rank", "ascending")])
        search, place = found["search"].to_numpy(), found["rank"].to_numpy() - 1
        low, high = np.ones((positives, len(names)), np.int64), np.zeros((positives, len(names)), np.int64)
        score = found["score"].to_numpy()
        low[place, search], high[place, search] = -(-band[0] * score // 100), band[1] * score // 100
        look = _search(mine, scale, _negatives(low, high), low.size, negatives)
        pairs = pa.table({
            "search": place.astype(np.int64) * len(names) + search, "anchor_id": names[search],
            "positive_id": found["id"], "positive_score": found["score"],
        })
        results.append(materialize(
            _first(rows.mapInArrow(look, FOUND), negatives)
            .join(spark.createDataFrame(pairs), "search")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        ))
    return reduce(DataFrame.unionByName, results)
