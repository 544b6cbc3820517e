"""Group near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints a few bits apart are found with the perfect binary Golay code: every
23-bit word is within three bits of exactly one of its 4,096 codewords.  The
*keys* of a word are the codewords of the word itself and of its 23 one-bit
neighbours, at most six, and words up to two bits apart always share a key.

A fingerprint is cut into three segments.  If two fingerprints differ in at most
four bits, either some segment is equal and another differs in at most two bits,
or every segment differs, by one, one and at most two bits.  Both cases give
shared keys: an equal segment with a Golay key of another one, or Golay keys of all
three, one of them the segment's own codeword.  Only rows with a shared key
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.textblocks import LOWER, spaced, text_blocks, word_bounds
from encore.operators.graph import connected_components
from encore.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator of the (23, 12) Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: A key with more fingerprints than this is compared in blocks by several tasks.
CROWD = 8192


def fingerprints(shingle_words: int):
    """Add ``fingerprint``: a bit is 1 if it is set in over half of the shingles' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, max_bytes=1 << 19):  # 64 counters per word
            starts, ends = word_bounds(data, offsets)
            first = np.searchsorted(starts, offsets)
            words = np.diff(first)
            text, begins = spaced(LOWER[data], starts, ends)
            text = text.tobytes()
            # A window of words that would leave its document ends with it.
            count = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
            shift = np.cumsum(count) - count
            at = np.arange(int(count.sum())) - np.repeat(shift - first[:-1], count)
            stop = np.minimum(at + shingle_words, np.repeat(first[1:], count))
            digest, seed = xxhash.xxh64_intdigest, HASH_SEED
            hashes = np.array([digest(text[a:b], seed) for a, b in zip(begins[at].tolist(), (begins[stop] - 1).tolist())], np.uint64)
            out = np.zeros(len(words), np.uint64)
            some = np.flatnonzero(count)
            if len(some):
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones = np.add.reduceat(bits, shift[some], axis=0, dtype=np.int32)
                packed = np.packbits(2 * ones > count[some][:, None], axis=1, bitorder="little")
                out[some] = packed.view(np.uint64).ravel()
            yield pa.RecordBatch.from_arrays([rows.column("id"), out.view(np.int64)], ["id", "fingerprint"])

    return run


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders by the generator of the top 12 bits, and the error of every remainder."""
    top = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        top = np.where((top >> bit) & 1, top ^ (GENERATOR << (bit - 11)), top)
    bits = [1 << i for i in range(23)]
    errors = np.array([0, *bits, *(a | b for a in bits for b in bits if a < b), *(a | b | c for a in bits for b in bits for c in bits if a < b < c)])
    table = np.zeros(1 << 11, np.int64)
    table[top[errors >> 11] ^ (errors & 0x7FF)] = errors
    return top, table


def codeword(word: np.ndarray) -> np.ndarray:
    """Number of the codeword within three bits of each 23-bit word."""
    top, table = _golay()
    return (word ^ table[top[word >> 11] ^ (word & 0x7FF)]) >> 11


def golay_keys(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Six columns of codeword numbers per word, the own one first, and which are in use."""
    near = codeword(word[:, None] ^ np.array([0, *(1 << i for i in range(23))]))
    own, rest = near[:, :1], np.sort(near[:, 1:], axis=1)
    new = rest != own
    new[:, 1:] &= rest[:, 1:] != rest[:, :-1]
    pick = np.argsort(~new, axis=1, kind="stable")[:, :5]
    return np.hstack([own, np.take_along_axis(rest, pick, 1)]), np.hstack([np.ones_like(own, bool), np.take_along_axis(new, pick, 1)])


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint once per key."""
    for batch in batches:
        for start in range(0, batch.num_rows, 5_000):
            marks = batch.column("fingerprint").to_numpy()[start : start + 5_000]
            parts = [((marks.view(np.uint64) >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
            keys = [golay_keys(part) for part in parts]
            rows, names = [], []
            for kind, (i, j) in enumerate([(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]):
                row, column = np.nonzero(keys[j][1])
                rows.append(row)
                names.append((kind << 40) | (parts[i][row] << 12) | keys[j][0][row, column])
            for a, b, c in np.ndindex(6, 6, 6):
                if 0 in (a, b, c):
                    row = np.flatnonzero(keys[0][1][:, a] & keys[1][1][:, b] & keys[2][1][:, c])
                    rows.append(row)
                    names.append((6 << 40) | (keys[0][0][row, a] << 24) | (keys[1][0][row, b] << 12) | keys[2][0][row, c])
            yield pa.RecordBatch.from_arrays([np.concatenate(names), marks[np.concatenate(rows)]], ["key", "fingerprint"])


def spanning_links(marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all that are connected within ``max_bits``, at most one per member."""
    left, right, rest = [], [], marks
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                queue += list(rest[near])
                left.append(np.full(int(near.sum()), one))
                right.append(rest[near])
                rest = rest[~near]
    none = np.zeros(0, marks.dtype)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _link(max_bits: int, crowd: int):
    """Compare the fingerprints of each key in rows sorted by key; set crowded keys aside."""

    def compare(key: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
        edge = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(edge, len(key)))
        left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        small = np.repeat(np.where(sizes <= 32, sizes, 0), sizes)
        for step in range(1, int(small.max(initial=0))):
            at = np.flatnonzero((small[step:] > step) & (key[step:] == key[:-step]))
            at = at[np.bitwise_count(marks[at] ^ marks[at + step]) <= max_bits]
            left.append(marks[at])
            right.append(marks[at + step])
        for start, size in zip(edge[sizes > 32], sizes[sizes > 32]):
            a, b = spanning_links(marks[start : start + size], max_bits)
            left.append(a)
            right.append(b)
        a, b = np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
        yield pa.RecordBatch.from_arrays([a, b, pa.nulls(len(a), pa.int64())], ["A", "B", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, marks, crowded = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            key = np.concatenate([key, batch.column("key").to_numpy()])
            marks = np.concatenate([marks, batch.column("fingerprint").to_numpy().view(np.uint64)])
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if last:
                yield from split(key[:last], marks[:last], crowded)
                key, marks = key[last:], marks[last:]
            if len(key) > crowd or (len(key) and key[0] == crowded):
                crowded = int(key[0])
                yield aside(key, marks)
                key, marks = key[:0], marks[:0]
        yield from split(key, marks, crowded)

    def aside(key, marks):
        return pa.RecordBatch.from_arrays([marks.view(np.int64), pa.nulls(len(key), pa.int64()), key], ["A", "B", "key"])

    def split(key, marks, crowded):
        rest = int(np.searchsorted(key, crowded, "right")) if crowded is not None and len(key) and key[0] == crowded else 0
        if rest:
            yield aside(key[:rest], marks[:rest])
        if rest < len(key):
            yield from compare(key[rest:], marks[rest:])

    return run


def _blocks(max_bits: int):
    def run(table: pa.Table) -> pa.Table:
        a, b = spanning_links(table["A"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"A": a.view(np.int64), "B": b.view(np.int64)})

    return run


def near_links(marks: DataFrame, max_bits: int, crowd: int = CROWD) -> DataFrame:
    """Links (A, B) between distinct fingerprints that connect all within ``max_bits``."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints up to 4 bits apart")
    dealt = marks.mapInArrow(_deal, "key long, fingerprint long").repartition("key").sortWithinPartitions("key")
    found = materialize(dealt.mapInArrow(_link(max_bits, crowd), "A long, B long, key long"))
    # Every pair of blocks of a crowded key meets in one task.
    crowded = found.where("key is not null").select("A", "key")
    sizes = crowded.groupBy("key").agg(F.ceil(F.count(F.lit(1)) * 2 / crowd).alias("n"))
    block = F.pmod(F.xxhash64("A"), F.col("n"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda x: F.struct(F.least(x, block).alias("i"), F.greatest(x, block).alias("j")))
    met = crowded.join(sizes, "key").select("key", "A", F.explode(pairs).alias("cell"))
    return (
        found.where("key is null").select("A", "B")
        .unionByName(met.groupBy("key", "cell").applyInArrow(_blocks(max_bits), "A long, B long"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and
    ``component_id``, the smallest id that can be reached over links of at most
    ``max_bits`` differing bits.  Texts with fewer words than a shingle are
    one shingle; a text without words, null or empty, has fingerprint 0 and links like
    any other.  Null ids are never a component's id unless it has no other.
    """
    return _grouped(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")), shingle_words, max_bits, crowd)


def _grouped(rows: DataFrame, shingle_words: int, max_bits: int, crowd: int) -> DataFrame:
    """Groups of rows (id, text) with ids of any type that has an order."""
    marked = materialize(rows.mapInArrow(fingerprints(shingle_words), f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long"))
    different = marked.select("fingerprint").distinct()
    links = near_links(different, max_bits, crowd)
    groups = materialize(connected_components(different, links, "fingerprint"))
    heads = marked.groupBy("fingerprint").agg(F.min("id").alias("id")).join(groups, "fingerprint")
    heads = heads.groupBy("ComponentId").agg(F.min("id").alias("component_id")).join(groups, "ComponentId")
    return marked.join(heads, "fingerprint").select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def one_of_each_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD
) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest id.

    Null ids come last.  Rows with equal ids are told apart by their texts, and of rows
    equal in both, any one stays.
    """
    number = F.col(doc_id).cast("long")
    key = F.struct(number.isNull().alias("none"), number.alias("number"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    groups = _grouped(docs.select(key.alias("id"), F.col(text).alias("text")), shingle_words, max_bits, crowd)
    first = materialize(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_key")).agg(F.count(F.lit(1)).alias("n")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("_key"))
    kept = rows.join(first, "_key", "left_semi")
    # Only repeated rows make it necessary to move the texts once more.
    if not first.where("n > 1").isEmpty():
        kept = kept.dropDuplicates(["_key"])
    return kept.select("row.*")


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
