"""Find benchmark items inside documents, however long the documents are.

The resemblance of a short item to a long text is close to nothing, so MinHash can't
compare them as they are.  Items are therefore partitioned by size, and for each
partition the documents are read in overlapping windows of twice its largest
size.  An item that a document holds lies whole in one window, whose resemblance to
it has a known lower bound, and enough independent minima find it.  Every
candidate is then verified by the exact share of the item's shingles in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.textblocks import LOWER, PUNCTUATION, HashSet, RangeHash, text_blocks, word_bounds

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: With 32 minima, an item whose window resembles it by 0.3 is missed once in 90,000.
MINIMA = 32
#: Sizes of one partition differ by at most this factor; windows are multiples of STEP shingles.
SIZE_RATIO = 1.25
STEP = 4
#: Items are compared in blocks of about this much text, each of which every task gets.
BLOCK_BYTES = 8 << 20

_FACTORS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for every word's shingle, each document's range, and which shingles count.

    Shingles ignore letter case (A-Z) and punctuation.  A text with fewer words has one
    shingle, all of its words.
    """
    data = LOWER[data]
    starts, ends = word_bounds(data, offsets, PUNCTUATION)
    bounds = np.searchsorted(starts, offsets)
    at = np.arange(len(starts))
    stop = np.repeat(bounds[1:], np.diff(bounds))
    whole = at + words <= stop
    whole[bounds[:-1][np.diff(bounds) > 0]] = True
    return RangeHash(RangeHash(data)(starts, ends))(at, np.minimum(at + words, stop)), bounds, whole


class ItemIndex:
    """MinHash signatures of items, partitioned by their number of shingles."""

    def __init__(self, items: list[tuple[object, str]], words: int, minima: int):
        batch = pa.RecordBatch.from_arrays([pa.array([t for _, t in items], pa.string())], ["text"])
        self.ids, self.sets = [i for i, _ in items], []
        for _, data, offsets in text_blocks(iter([batch])):
            hashes, bounds, whole = shingles(data, offsets, words)
            self.sets += [np.unique(hashes[a:b][whole[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
        classes: dict[int, list[int]] = {}
        for i, own in enumerate(self.sets):
            if len(own):
                power = int(np.ceil(np.log(len(own)) / np.log(SIZE_RATIO) - 1e-9))
                classes.setdefault(-(-int(SIZE_RATIO**power + 1e-9) // STEP), []).append(i)
        self.tables = []
        for width, members in classes.items():
            for j in range(minima):
                low = np.array([(self.sets[i] * _FACTORS[j]).min() for i in members])
                self.tables.append((j, width, HashSet(_folded(low)), _folded(low), np.array(members)))

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, first shingle, end) of the windows that share a minimum with an item."""
        size = -(-len(hashes) // STEP) * STEP
        padded = np.append(hashes, np.full(size - len(hashes), hashes[-1:]))
        done = -1
        for j, width, known, low, members in sorted(self.tables, key=lambda t: t[0]):
            if j != done:
                each = padded * _FACTORS[j]
                least = np.minimum(np.minimum(each[0::4], each[1::4]), np.minimum(each[2::4], each[3::4]))
                done = j
            block = np.minimum.reduceat(least, np.arange(0, len(least), width))
            window = np.minimum(block, np.append(block[1:], block[-1:]))
            at, number = known.find(_folded(window))
            for w, n in set(zip(at.tolist(), number.tolist())):
                for item in members[low == known.values[n]].tolist():
                    yield item, w * width * STEP, (w + 2) * width * STEP


def _folded(x: np.ndarray) -> np.ndarray:
    return x ^ (x >> np.uint64(32))


def _contained(index: ItemIndex, data: np.ndarray, offsets: np.ndarray, words: int, least: float) -> list[tuple[int, int, float]]:
    """(text, item, share of shingles) of the items that a block's texts contain."""
    hashes, bounds, whole = shingles(data, offsets, words)
    if not len(hashes):
        return []
    pairs = set()
    for item, start, end in index.candidates(hashes):
        first = int(np.searchsorted(bounds, start, "right")) - 1
        last = int(np.searchsorted(bounds, min(end, len(hashes)), "left"))
        pairs.update((doc, item) for doc in range(first, last))
    found, texts = [], {}
    for doc, item in sorted(pairs):
        if doc not in texts:
            own = slice(bounds[doc], bounds[doc + 1])
            texts = {doc: np.unique(hashes[own][whole[own]])}
        share = np.isin(index.sets[item], texts[doc], assume_unique=True).mean()
        if share >= least:
            found.append((doc, item, share))
    return found


def _search(items: list[tuple[object, str]], words: int, least: float, minima: int, item_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, words, minima)
        for rows, data, offsets in text_blocks(batches):
            found = _contained(index, data, offsets, words, least)
            if found:
                docs, which, share = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(docs)), pa.array([index.ids[i] for i in which], item_type), pa.array(share, pa.float64())],
                    ["doc_id", "item_id", "containment"],
                )

    return run


def _without(items: list[tuple[object, str]], words: int, least: float, minima: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, words, minima)
        for rows, data, offsets in text_blocks(batches):
            clean = np.ones(len(rows), bool)
            clean[[doc for doc, _, _ in _contained(index, data, offsets, words, least)]] = False
            yield rows.select(["row"]).filter(pa.array(clean))

    return run


def _item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of about ``block_bytes``, one after the other."""
    items = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    volume = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, -(-volume // block_bytes))
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]


def find_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, least: float = MIN_CONTAINMENT, minima: int = MINIMA,
    doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pairs of a document and an item that it contains, with the share of shingles found.

    An item is contained if at least ``least`` of its distinct shingles stand in the
    document.  Items without words are in no document; items with equal texts are
    each reported.  Items are compared in as many blocks as their text needs, one scan of
    the documents each, so neither the driver nor a task ever holds more than one.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = items.select(F.col(item_id).alias("id"))
    schema = f"doc_id {docs.schema['id'].dataType.simpleString()}, item_id {kind.schema['id'].dataType.simpleString()}, containment double"
    item_type = kind.limit(0).toArrow().schema.field("id").type
    parts = [docs.mapInArrow(_search(rows, shingle_words, least, minima, item_type), schema) for rows in _item_blocks(items, item_id, text, block_bytes)]
    return reduce(DataFrame.unionByName, parts)


def without_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, least: float = MIN_CONTAINMENT, minima: int = MINIMA,
    item_id: str = "item_id", text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows of ``docs`` whose text contains no item, as :func:`find_items` judges it.

    Each row is judged by its own text, so ids can be null or repeated.
    """
    for rows in _item_blocks(items, item_id, text, block_bytes):
        whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
        docs = whole.mapInArrow(_without(rows, shingle_words, least, minima), f"row {whole.schema['row'].dataType.simpleString()}").select("row.*")
    return docs


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that leaked into documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
