"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

A text's best segmentation has the highest sum of piece scores.  Pieces never reach from a
word into the space after it, so a text is a row of *units*, a word with the spaces
before it, and each different unit is segmented once.  Thousands of units advance
together through a forward and a backward Viterbi pass over their piece lattices.

The N best segmentations of a whole text come from A* search, backwards from its end.  The
forward Viterbi scores are its heuristic: they are the exact cost of what remains, so
it expands only what the answers need.  It searches just the units whose second-best
segmentation costs least; no other unit can change in any of the N best.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.textblocks import HashSet, RangeHash, ragged, text_blocks

MODEL_FILE = "piece_bpe_32k.model"
#: Units are segmented in groups of about this many bytes.
GROUP_BYTES = 1 << 20
#: A worker forgets its segmented units when it holds this many.
MAX_UNITS = 600_000
#: A byte token costs this much more than the rarest piece.
BYTE_PENALTY = 10.0


class Vocabulary:
    """Pieces as bytes, with a space for the vocabulary's word mark, and their scores.

    Scores of a unigram model are log probabilities.  A BPE model has merge ranks
    instead, which Zipf's law turns into log probabilities.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [b""] * size
        self.bytes = np.full(256, -1)
        usable = []
        for i in range(size):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.bytes[value], self.text[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.text[i] = model.id_to_piece(i).replace("▁", " ").encode()
                usable.append(i)
        if (self.bytes < 0).any():
            raise ValueError("the vocabulary has no byte fallback")
        score = np.array([model.get_score(i) for i in usable])
        if (score == np.round(score)).all():
            score = -np.log(score.max() - score + 2.7)
            score -= np.log(np.exp(score).sum())
        self.score = np.full(size + 1, -np.inf)  # the last one stands for no piece
        self.score[usable] = score
        self.score[self.bytes] = score.min() - BYTE_PENALTY
        self.size = np.array([len(t) for t in self.text])
        self.ids = {self.text[i]: i for i in usable}
        self.joined = np.frombuffer(b"".join(self.text), np.uint8)
        self.begin = np.cumsum(self.size) - self.size
        ends = self.begin + self.size
        hashed = RangeHash(self.joined)(self.begin, ends)
        self.lengths: list[tuple[int, HashSet, np.ndarray]] = []
        for length in np.unique(self.size[usable]).tolist():
            own = np.array([i for i in usable if self.size[i] == length])
            known = HashSet(hashed[own], 18)
            self.lengths.append((length, known, own[np.argsort(hashed[own])]))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of texts from their piece ids, without the space put in front."""
        ends = np.append(0, np.cumsum(self.size[ids]))[bounds]
        data = self.joined[ragged(self.begin[ids], self.size[ids])]
        some = np.diff(ends) > 0
        keep = np.ones(len(data), bool)
        keep[ends[:-1][some]] = False
        return data[keep], ends - np.append(0, np.cumsum(some))


def segment(
    vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, second_best: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best segmentation of each unit: ids, bounds, score, and what the second best loses (NaN if not asked for)."""
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], starts[order]
    base = np.cumsum(sizes + 1) - sizes - 1  # each unit has a node before every byte and one at its end
    nodes = int(base[-1] + sizes[-1] + 1)
    at = ragged(base, sizes)
    text = np.zeros(nodes, np.uint8)
    text[at] = data[ragged(starts, sizes)]
    room = np.zeros(nodes, np.int64)
    room[at] = np.repeat(base + sizes, sizes) - at
    hashed = RangeHash(text)
    edges = []
    for length, known, ids in vocabulary.lengths:
        piece = np.full(nodes, -1, np.int32)
        if length == 1:
            piece[at] = vocabulary.bytes[text[at]]
        possible = at[room[at] >= length]
        hit, number = known.find(hashed(possible, possible + length))
        if not len(hit) and length > 1:
            continue
        piece[possible[hit]] = ids[number]
        edges.append((length, piece))
    score = vocabulary.score
    forward, taken = np.full(nodes, -np.inf), np.full(nodes, -1, np.int32)
    forward[base] = 0.0
    for step in range(1, int(sizes[0]) + 1):
        node = base[: int(np.searchsorted(-sizes, -step, "right"))] + step
        best, which = forward[node], taken[node]
        for length, piece in edges:
            if length > step:
                break
            own = piece[node - length]
            total = forward[node - length] + score[own]
            better = total > best
            best, which = np.where(better, total, best), np.where(better, own, which)
        forward[node], taken[node] = best, which
    # Walk the best paths from their ends.
    live, node, rows, steps = np.arange(len(base)), base + sizes, [], []
    chosen = np.full(nodes, -1, np.int32)
    while len(live):
        own = taken[node]
        rows.append(live)
        steps.append(own)
        node = node - vocabulary.size[own]
        chosen[node] = own
        more = node > base[live]
        live, node = live[more], node[more]
    row, ids = np.concatenate(rows), np.concatenate(steps)
    back = np.argsort(row[::-1], kind="stable")
    ids, count = ids[::-1][back], np.bincount(row, minlength=len(base))
    inverse = np.argsort(order)
    best_score = forward[base + sizes]
    begin = np.cumsum(count) - count
    best_ids, bounds = ids[ragged(begin[inverse], count[inverse])], np.append(0, np.cumsum(count[inverse]))
    if not second_best:
        return best_ids, bounds, best_score[inverse], np.full(len(base), np.nan)
    # The second best has a piece off the best path: the best path through each such piece.
    backward, second = np.full(nodes, -np.inf), np.full(len(base), -np.inf)
    backward[base + sizes] = 0.0
    for step in range(1, int(sizes[0]) + 1):
        live = int(np.searchsorted(-sizes, -step, "right"))
        node = base[:live] + sizes[:live] - step
        best = backward[node]
        for length, piece in edges:
            if length > step:
                break
            own = piece[node]
            total = backward[node + length] + score[own]
            best = np.maximum(best, total)
            second[:live] = np.maximum(second[:live], np.where(own != chosen[node], total + forward[node], -np.inf))
        backward[node] = best
    return best_ids, bounds, best_score[inverse], (best_score - second)[inverse]


class Encoder:
    """Segments texts, remembering the units it has seen."""

    def __init__(self, path: str, second_best: bool = True):
        self.vocabulary, self.second_best = Vocabulary(path), second_best
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)  # of each known hash in the lists below
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.score, self.loss = np.zeros(0), np.zeros(0)

    def segment(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, bounds, scores and second-best losses of units not seen before."""
        return segment(self.vocabulary, data, starts, sizes, self.second_best)

    def learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Segment the units not seen before; returns the place of every unit."""
        every, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, every)
        fresh = np.append(self.known, np.uint64(0))[at] != every
        fresh |= at == len(self.known)
        place = np.zeros(len(every), np.int64)
        place[~fresh] = self.place[at[~fresh]]
        place[fresh] = len(self.place) + np.arange(np.count_nonzero(fresh))
        at, new, first = at[fresh], every[fresh], first[fresh]
        sizes = (ends - starts)[first]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // GROUP_BYTES)) + 1
        for part in np.split(np.arange(len(new)), cuts):
            if len(part):
                ids, bounds, score, loss = self.segment(data, starts[first[part]], sizes[part])
                self.bounds = np.append(self.bounds, bounds[1:] + self.bounds[-1])
                self.ids = np.append(self.ids, ids.astype(np.int32))
                self.score, self.loss = np.append(self.score, score), np.append(self.loss, loss)
        self.place = np.insert(self.place, at, len(self.place) + np.arange(len(new)))
        self.known = np.insert(self.known, at, new)
        return place[which]

    def encode(self, data: np.ndarray, offsets: np.ndarray):
        """Ids and bounds of each text, its units' places, and where the units stand.

        Returns (ids, bounds, unit, unit bounds, text with spaces in front, unit starts, unit ends).
        """
        some = np.diff(offsets) > 0
        lead = np.append(0, np.cumsum(some))
        text = np.insert(data, offsets[:-1][some], 32)  # a space in front of each text
        offsets = offsets + lead
        start = text == 32
        start[1:] &= text[:-1] != 32
        start[offsets[:-1][some]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(text))
        hashes = RangeHash(text)(starts, ends)
        if len(self.known) > MAX_UNITS:
            self.forget()
        unit = self.learn(text, hashes, starts, ends)
        count = np.diff(self.bounds)[unit]
        units = np.searchsorted(starts, offsets)
        return self.ids[ragged(self.bounds[unit], count)], np.append(0, np.cumsum(count))[units], unit, units, text, starts, ends

    @lru_cache(maxsize=50_000)
    def lattice(self, unit: bytes) -> tuple[list[float], list[list[tuple[int, int, float]]]]:
        """Forward scores of a unit's nodes, and the pieces (start, id, score) that end at each."""
        v = self.vocabulary
        longest = v.lengths[-1][0]
        forward, ending = [0.0], [[]]
        for end in range(1, len(unit) + 1):
            pieces = [(s, v.ids[p]) for s in range(max(0, end - longest), end) if (p := unit[s:end]) in v.ids]
            if unit[end - 1 : end] not in v.ids:
                pieces.append((end - 1, int(v.bytes[unit[end - 1]])))
            ending.append([(s, i, float(v.score[i])) for s, i in pieces])
            forward.append(max(forward[s] + c for s, _, c in ending[-1]))
        return forward, ending

    def n_best(self, units: list[bytes], n: int) -> list[tuple[float, list[list[int]]]]:
        """The ``n`` best segmentations of a row of units: (score, ids of each unit)."""
        lattices = [self.lattice(u) for u in units]
        before = [0.0]
        for forward, _ in lattices:
            before.append(before[-1] + forward[-1])
        last = len(units) - 1
        # (minus the best total through here, order, unit, node, score so far, pieces behind)
        heap = [(-before[-1], 0, last, len(units[last]), 0.0, None)] if units else []
        found, pushed = [], 0
        while heap and len(found) < n:
            _, _, unit, node, score, behind = heapq.heappop(heap)
            if node == 0:
                if unit == 0:
                    rows: list[list[int]] = [[] for _ in units]
                    while behind:
                        (own, piece), behind = behind
                        rows[own].append(piece)
                    found.append((score, rows))
                    continue
                unit, node = unit - 1, len(units[unit - 1])
            forward, ending = lattices[unit]
            for start, piece, cost in ending[node]:
                pushed += 1
                total = score + cost
                heapq.heappush(heap, (-(total + before[unit] + forward[start]), pushed, unit, start, total, ((unit, piece), behind)))
        return found


@lru_cache(maxsize=2)
def encoder(path: str, second_best: bool = True) -> Encoder:
    """One per worker process, so that partitions share what it remembers."""
    return Encoder(path, second_best)


EDIT = "struct<start:int,stop:int,ids:array<int>>"


def _alternatives(own: Encoder, n: int, unit, units, text, starts, ends) -> list[list[dict]]:
    """Second to n-th best segmentation of each text, as changes to the best one."""
    out = []
    counts = np.append(0, np.cumsum(np.diff(own.bounds)[unit]))
    for a, b in zip(units[:-1].tolist(), units[1:].tolist()):
        loss = own.loss[unit[a:b]]
        pick = np.argpartition(loss, n - 2)[: n - 1] if b - a >= n else np.arange(b - a)
        pick = np.sort(pick) + a
        score = float(own.score[unit[a:b]].sum())
        found = own.n_best([text[starts[i] : ends[i]].tobytes() for i in pick], n)
        rows = []
        for total, ids in found[1:]:
            edits = [
                {"start": int(counts[i] - counts[a]), "stop": int(counts[i + 1] - counts[a]), "ids": new}
                for i, new, best in zip(pick.tolist(), ids, found[0][1])
                if new != best
            ]
            rows.append({"score": score + total - found[0][0], "edits": edits})
        # Equal scores can come in another order than the passes chose.
        for i, best in zip(pick.tolist(), found[0][1] if found else []):
            if best != own.ids[own.bounds[unit[i]] : own.bounds[unit[i] + 1]].tolist():
                for row in rows:
                    start = int(counts[i] - counts[a])
                    if all(e["start"] != start for e in row["edits"]):
                        row["edits"].append({"start": start, "stop": int(counts[i + 1] - counts[a]), "ids": best})
        out.append(rows)
    return out


def _encode(path: str, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path, n > 1)
        edit = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("ids", pa.list_(pa.int32()))])
        kind = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(edit))]))
        for rows, data, offsets in text_blocks(batches):
            ids, bounds, unit, units, text, starts, ends = own.encode(data, offsets)
            back, cuts = own.vocabulary.decode(ids, bounds)
            if len(back) == len(data):
                wrong = np.diff(np.append(0, np.cumsum(back != data))[offsets])
                exact = (wrong == 0) & (np.diff(cuts) == np.diff(offsets))
            else:
                exact = np.array([np.array_equal(back[a:b], data[c:d]) for a, b, c, d in zip(cuts[:-1], cuts[1:], offsets[:-1], offsets[1:])])
            score = np.diff(np.append(0, np.cumsum(own.score[unit]))[units])
            others = _alternatives(own, n, unit, units, text, starts, ends) if n > 1 else [[]] * len(rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())), np.diff(bounds).astype(np.int64), score, pa.array(others, kind), exact],
                ["doc_id", "ids", "n_pieces", "score", "alternatives", "exact"],
            )

    return run


def encode_texts(docs: DataFrame, vocabulary: str, n_best: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Piece ids of every text's best segmentation, and the next best ones.

    ``alternatives`` lists the second to ``n_best``-th segmentation with its score as changes
    to ``ids``: replace ``ids[start:stop]`` by ``edits.ids``.  Equal scores are in no
    particular order.  ``exact`` tells that decoding gives the text back, which holds for any
    UTF-8 text.  A null or empty text has no pieces.
    """
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _encode(vocabulary, n_best),
        f"doc_id {docs.schema[doc_id].dataType.simpleString()}, ids array<int>, n_pieces long, score double, "
        f"alternatives array<struct<score:double,edits:array<{EDIT}>>>, exact boolean",
    )


def decode_texts(encoded: DataFrame, vocabulary: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The texts of rows of piece ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary).vocabulary
        for batch in batches:
            rows = [r or [] for r in batch.column("ids").to_pylist()]
            bounds = np.append(0, np.cumsum([len(r) for r in rows])).astype(np.int64)
            data, cuts = own.decode(np.array([i for r in rows for i in r], np.int64), bounds)
            data = data.tobytes()
            texts = [data[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col(doc_id).alias("id"), F.col(ids).alias("ids")).mapInArrow(
        run, f"doc_id {encoded.schema[doc_id].dataType.simpleString()}, text string"
    )


def run_encode_pieces(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as piece ids, with its next best segmentations; see ``encode_texts``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE))
